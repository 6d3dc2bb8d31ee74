"""Near-duplicate documents by SimHash fingerprints and a trie self-join.

A fingerprint has 64 bits; bit i is set if it is set in over half of the hashes
of the document's word shingles.  The distinct fingerprints form a binary trie.
The join walks pairs of its nodes from the root down, adds up the bits in which
the two paths differ and gives up a pair once they exceed the budget.  The top
levels are walked by Spark, which deals the remaining pairs of subtrees to
tasks; a pair that is still crowded is taken further down before.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.llm.components import connected_components
from quarry.sinks import Workspace
from quarry.sources import scan_table

BITS = 64
BYTE_LANES = np.uint64(0x0101010101010101)


def simhash(text: bytes | None, shingle: int = 3, seed: int = 42) -> int:
    """The fingerprint of a text's lower-cased words, as an unsigned number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(shingle, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], seed)
         for a, b in zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist(), strict=True)),
        np.uint64, len(words) - size + 1)
    # eight counters of one byte each ride in a word: 255 hashes fit before one is full
    blocks = np.arange(0, len(hashes), 255)
    result = 0
    for bit in range(8):
        lanes = np.add.reduceat((hashes >> np.uint64(bit)) & BYTE_LANES, blocks)
        counts = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        result |= sum(1 << (8 * byte + bit) for byte in np.flatnonzero(2 * counts > len(hashes)).tolist())
    return result


def trie_links(left: np.ndarray, right: np.ndarray, depth: int, used: int, budget: int,
               chunk: int = 1 << 19) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of two sorted arrays of distinct fingerprints within ``budget`` bits.

    Each array is the subtree of one node at ``depth``; the paths to the two
    nodes differ in ``used`` bits.  Passing the same array twice joins a subtree
    with itself and gives each pair once.
    """
    itself = left is right
    zeros: dict[int, list[np.ndarray]] = {}

    def middle(side: int, values: np.ndarray, first: np.ndarray, past: np.ndarray, level: int) -> np.ndarray:
        """Where the subtree's bit at ``level`` turns from 0 to 1."""
        if level not in zeros:
            zeros[level] = [np.concatenate(([0], np.cumsum((v >> np.uint64(BITS - 1 - level)) & np.uint64(1) == 0)))
                            for v in ([left] if itself else [left, right])]
        count = zeros[level][0 if itself else side]
        return first + count[past] - count[first]

    found: list[tuple[np.ndarray, np.ndarray]] = []
    start = np.zeros(1, np.int64)
    waiting = [(depth, start, start + len(left), start, start + len(right), start + used)]
    while waiting:
        level, a0, a1, b0, b1, bits = waiting.pop()
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            i, j = a0[single], b0[single]
            near = np.bitwise_count(left[i] ^ right[j]) <= budget
            if itself:
                near &= i != j
            found.append((i[near], j[near]))
            a0, a1, b0, b1, bits = (x[~single] for x in (a0, a1, b0, b1, bits))
        if not len(a0):
            continue
        am, bm = middle(0, left, a0, a1, level), middle(1, right, b0, b1, level)
        twice = (a0 == b0) & (a1 == b1) if itself else np.zeros(len(a0), bool)
        children = []
        for x0, x1, y0, y1, more in ((a0, am, b0, bm, 0), (am, a1, bm, b1, 0), (a0, am, bm, b1, 1), (am, a1, b0, bm, 1)):
            keep = (x1 > x0) & (y1 > y0) & (bits + more <= budget)
            if more and x0 is am:
                keep &= ~twice
            children.append([x[keep] for x in (x0, x1, y0, y1, bits + more)])
        merged = [np.concatenate(x) for x in zip(*children, strict=True)]
        for first in range(0, len(merged[0]), chunk):
            waiting.append((level + 1, *(x[first:first + chunk] for x in merged)))
    if not found:
        return start[:0], start[:0]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _spanning_links(table: pa.Table, budget: int) -> pa.Table:
    """Link each fingerprint of a pair of subtrees to one of its cluster there."""
    depth, low, path = (table[c][0].as_py() for c in ("depth", "node", "path"))
    prints = np.unique(table["fingerprint"].to_numpy().view(np.uint64))
    is_low = prints >> np.uint64(BITS - depth) == np.uint64(low)
    left = prints[is_low]
    right = left if path == 0 else prints[~is_low]
    both = left if path == 0 else np.concatenate((left, right))
    i, j = trie_links(left, right, depth, path.bit_count(), budget)
    parent = list(range(len(both)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    for x, y in zip(i.tolist(), (j if path == 0 else j + len(left)).tolist(), strict=True):
        x, y = root(x), root(y)
        parent[max(x, y)] = min(x, y)
    linked = np.array([x for x in range(len(both)) if parent[x] != x], np.int64)
    roots = np.array([root(x) for x in linked.tolist()], np.int64)
    return pa.table({"a": both[linked].view(np.int64), "b": both[roots].view(np.int64)})


def link_fingerprints(prints: DataFrame, budget: int, ws: Workspace, leaf: int = 1 << 17) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints within ``budget`` bits.

    ``leaf`` is the number of fingerprints a subtree may hold to be handled by
    one task.
    """
    def descend(pairs: DataFrame, depth: int, bits: int) -> DataFrame:
        """Deal each fingerprint to the pairs of nodes ``bits`` levels below.

        A pair is known by its smaller node and the bits where the paths differ.
        """
        own = F.shiftrightunsigned("fingerprint", BITS - depth - bits)
        masks = F.array(*[F.lit(m).cast("long") for m in _masks(bits, budget)])
        return (pairs.select("fingerprint", own.alias("own"), "path", F.explode(masks).alias("mask"))
                .withColumn("path", F.shiftleft("path", bits).bitwiseOR(F.col("mask")))
                .where(F.bit_count("path") <= budget)
                .select("fingerprint", F.lit(depth + bits).alias("depth"),
                        F.least("own", F.col("own").bitwiseXOR(F.col("path"))).alias("node"), "path"))

    bits = max(3, math.ceil(math.log2(max(1, prints.count()) / leaf)))
    pairs, depth, ready = descend(prints.select("fingerprint", F.lit(0).cast("long").alias("path")), 0, bits), bits, []
    while depth < BITS - 4:
        ws.overwrite(pairs.groupBy("node", "path").count().where(F.col("count") > 4 * leaf).select("node", "path"),
                     f"crowded_{depth}")
        crowded = ws.read(f"crowded_{depth}")
        if crowded.isEmpty():
            break
        ready.append(pairs.join(crowded, ["node", "path"], "left_anti"))
        pairs = descend(pairs.join(crowded, ["node", "path"], "left_semi"), depth, 4)
        depth += 4
    for more in ready:
        pairs = pairs.unionByName(more)
    return pairs.groupBy("depth", "node", "path").applyInArrow(lambda t: _spanning_links(t, budget), "a long, b long")


def _masks(bits: int, budget: int) -> list[int]:
    """All numbers of ``bits`` bits with at most ``budget`` of them set."""
    masks = {0}
    for _ in range(budget):
        masks |= {m | 1 << i for m in masks for i in range(bits)}
    return sorted(masks)


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, leaf: int = 1 << 17) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Documents belong together if a chain of fingerprints, each at most
    ``max_bits`` bits from the next, leads from one to the other;
    ``component_id`` is the smallest ``doc_id`` of the group.  Texts without
    words, null ones too, have fingerprint 0.  A row without ``doc_id`` gets the
    group of its text, which is null if no row there has one; repeated rows are
    kept.  Exact copies meet in one fingerprint before anything is joined.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    ws = Workspace.fresh(docs.sparkSession, "near-duplicates")
    ws.overwrite(docs.select("doc_id", fingerprint(F.col("text").cast("binary")).alias("fingerprint")), "fingerprints")
    marked = ws.read("fingerprints")
    ws.overwrite(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    distinct = ws.read("distinct")
    roots = connected_components(link_fingerprints(distinct, max_bits, ws, leaf), ws)
    grouped = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    groups = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(groups, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near copies: of each group one row, that with the smallest ``doc_id``.

    A row without ``doc_id`` is kept only if its group has no other; of rows that
    share the smallest ``doc_id`` one is kept.
    """
    ws = Workspace.fresh(docs.sparkSession, "keyed-documents")
    row = "_" * max(map(len, docs.columns)) + "row"  # longer than any column of the documents
    # stored, as a recomputed row may get another number
    ws.overwrite(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    rows = ws.read("documents")
    # unique, and ordered like doc_id with missing ones last
    key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col(row).alias("row"))
    groups = near_duplicate_groups(rows.select(key.alias("doc_id"), "text"), shingle, max_bits)
    copies = groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias(row))
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder: 3-word shingles, 2 bits."""
    return near_duplicate_groups(scan_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

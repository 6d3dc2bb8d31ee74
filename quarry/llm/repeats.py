"""Removal of long strings that an earlier document already holds.

A text that an earlier document has as well goes as a whole.  In the others, any
string of 50 bytes holds an anchor: the 24 bytes with the smallest hash in
it.  Equal strings have equal anchors, so only the surroundings of anchors that
occur in several documents can repeat.  Equal surroundings are merged, and each
task sorts the suffixes of its share into an array with common-prefix lengths.
A scan with a stack walks the tree of common-prefix intervals and reports every
repeat that can't be extended to the left or right, with all its places.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from quarry.session import freed_shuffles
from quarry.sinks import Workspace
from quarry.sources import scan_table

GRAM = 24
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    return tuple(np.concatenate(([np.uint64(1)], np.cumprod(np.full(size - 1, b, np.uint64))))
                 for b in (BASE, pow(BASE, -1, 1 << 64)))


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each stretch of ``width`` values."""
    size, out = 1, values
    while size * 2 <= width:
        out, size = pick(out[:-size], out[size:]), size * 2
    count = len(values) - width + 1
    return pick(out[:count], out[width - size:width - size + count])


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the anchors of all strings of ``length`` bytes."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    up, down = _powers(1 << max(16, len(text).bit_length()))
    sums = np.concatenate(([np.uint64(0)], np.cumsum(np.frombuffer(text, np.uint8) * up[:len(text)])))
    hashes = (sums[GRAM:] - sums[:-GRAM]) * down[:len(text) - GRAM + 1]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    width = length - GRAM + 1
    least = np.pad(_sliding(hashes, width, np.minimum), width - 1)
    starts = np.flatnonzero(hashes == _sliding(least, width, np.maximum))
    return hashes[starts].view(np.int64), starts


def maximal_repeats(texts: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Length and places (text, start) of every maximal repeat of at least ``length`` bytes.

    Every suffix takes as much memory as the longest text, so the texts should be short.
    """
    sizes = np.array([len(t) for t in texts])
    counts, longest = np.maximum(0, sizes - length + 1), int(sizes.max(initial=1))
    letters = np.frombuffer(b"".join(t.ljust(2 * longest, b"\0") for t in texts), np.uint8).reshape(-1, 2 * longest)
    text = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    suffixes = np.lib.stride_tricks.sliding_window_view(letters, longest, axis=1)[text, start]
    order = np.lexsort((sizes[text] - start, suffixes.view(f"S{longest}").ravel()))
    text, start, suffixes = text[order], start[order], suffixes[order]
    # common prefixes of neighbours, within both suffixes
    differ, left_over = suffixes[1:] != suffixes[:-1], sizes[text] - start
    prefix = np.where(differ.any(axis=1), differ.argmax(axis=1), longest)
    prefix = np.minimum(prefix, np.minimum(left_over[1:], left_over[:-1]))
    prefix = np.concatenate(([0], np.where(prefix < length, 0, prefix), [0]))
    # a text's start differs from anything to the left of the others
    before = np.where(start > 0, letters[text, start - 1], -1 - text).tolist()
    # an open interval: common prefix, first suffix, the byte to the left (None once they differ)
    stack: list[list] = []
    inside = np.flatnonzero(prefix[1:] + prefix[:-1])
    for k, common in zip(inside.tolist(), prefix[inside + 1].tolist(), strict=True):
        first, left = k, before[k]
        while stack and stack[-1][0] > common:
            size, first, byte = stack.pop()
            left = left if left == byte else None
            if left is None:
                yield size, list(zip(text[first:k + 1].tolist(), start[first:k + 1].tolist(), strict=True))
        if common and (not stack or stack[-1][0] < common):
            stack.append([common, first, left])
        elif stack and stack[-1][2] != left:
            stack[-1][2] = None


def _merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    """The same bytes as ranges that neither overlap nor touch."""
    out: list[list[int]] = []
    for first, past in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1][1] = max(past, out[-1][1])
        else:
            out.append([first, past])
    return out


def exact_copies(texts: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` and ``size`` of the texts that a document with a smaller id has as well."""
    marked = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").cast("long").alias("size"))
    groups = marked.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    return marked.join(groups.select("digest", "first"), "digest").where("first < doc_id").select("doc_id", "digest", "size")


def _without(texts: pa.Table, copies: pa.Table) -> pa.Table:
    """The rows of a block that are no copies of earlier texts."""
    known = set(zip(copies["doc_id"].to_pylist(), copies["digest"].to_pylist(), strict=True))
    if not known:
        return texts
    ids = {doc_id for doc_id, _ in known}
    return texts.filter(pa.array([doc_id not in ids or (doc_id, sha256(text.as_py()).digest()) not in known
                                  for doc_id, text in zip(texts["doc_id"].to_pylist(), texts["text"], strict=True)], pa.bool_()))


def _shared_anchors(blocks: DataFrame, copies: DataFrame, length: int, shares: int) -> DataFrame:
    """``block`` and ``keys``: the anchors of each block of texts that occur in several texts, copies left out.

    Anchors travel as packed 32-bit remainders.  A share holds a few million, so
    one in a thousand looks shared by chance; that costs work, but changes no result.
    """
    def mark(table: pa.Table, copies: pa.Table) -> pa.Table:
        table = _without(table, copies)
        found = [np.unique(anchors(t.as_py(), length)[0]) for t in table["text"]] or [np.zeros(0, np.int64)]
        values, counts = np.unique(np.concatenate(found), return_counts=True)
        # twice what several texts of this block hold
        keys = np.sort(anchor_keys(np.repeat(values, np.minimum(counts, 2)), shares))
        share, first = np.unique(keys >> np.uint64(32), return_index=True)
        packed = [part.astype(np.uint32).tobytes() for part in np.split(keys, first[1:])] if len(keys) else []
        block = table["block"][0] if len(share) else pa.scalar(0, pa.int64())
        return pa.table({"block": pa.repeat(block, len(share)), "share": share.astype(np.int64),
                         "anchors": pa.array(packed, pa.binary())})

    def compare(table: pa.Table) -> pa.Table:
        rows = [np.frombuffer(row.as_py(), np.uint32) for row in table["anchors"]]
        values, counts = np.unique(np.concatenate(rows), return_counts=True)
        shared, share = values[counts > 1], np.uint64(table["share"][0].as_py() << 32)
        keys = [(np.intersect1d(row, shared) + share).tobytes() for row in rows]
        return pa.table({"block": table["block"], "keys": pa.array(keys, pa.binary())})

    return blocks.groupBy("block").cogroup(copies.groupBy("block")).applyInArrow(
        mark, "block long, share long, anchors binary").groupBy("share").applyInArrow(compare, "block long, keys binary")


def anchor_keys(hashes: np.ndarray, shares: int) -> np.ndarray:
    """Share of each anchor in the upper half, a remainder of its hash in the lower."""
    hashes = hashes.view(np.uint64)
    return (hashes % np.uint64(shares) << np.uint64(32)) + (hashes // np.uint64(shares) & np.uint64(0xFFFFFFFF))


def find_repeats(docs: DataFrame, length: int = 50, ws: Workspace | None = None, block_bytes: int = 1 << 24,
                 task_texts: int = 8000) -> DataFrame:
    """``doc_id``, ``first``, ``past``: byte ranges that an earlier document holds as well.

    Ranges may overlap.  Texts are read in blocks of about ``block_bytes``;
    ``task_texts`` is the mean number of anchor surroundings whose suffixes one
    task sorts at a time.
    """
    ws = ws or Workspace.fresh(docs.sparkSession, "repeats")
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    shares = math.ceil((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes)
    block = F.pmod(F.xxhash64("doc_id"), F.lit(shares)).alias("block")
    with freed_shuffles(docs.sparkSession):
        ws.overwrite(exact_copies(texts), "copies")
    copied = ws.read("copies")
    blocks, copies = texts.select("*", block), copied.select("doc_id", "digest", block)

    def surround(texts: pa.Table, shared: pa.Table) -> pa.Table:
        known = np.frombuffer(b"".join(shared["keys"].drop_null().to_pylist()), np.uint64)
        texts = _without(texts, shared.filter(pc.is_valid(shared["digest"])))
        ids = texts["doc_id"].to_numpy()
        found = []
        for row in np.argsort(ids, kind="stable").tolist():
            hashes, starts = anchors(texts["text"][row].as_py(), length)
            found.append((row, hashes, starts))
        held = np.isin(anchor_keys(np.concatenate([h for _, h, _ in found] or [np.zeros(0, np.int64)]), shares), known)
        seen: dict[tuple[int, int], int] = {}
        rows, latest, at = [], [], 0
        for row, hashes, starts in found:
            mine, at = held[at:at + len(hashes)], at + len(hashes)
            if not mine.any():
                continue
            text, doc_id = texts["text"][row].as_py(), int(ids[row])
            for anchor, start in zip(hashes[mine].tolist(), starts[mine].tolist(), strict=True):
                first = max(0, start - length + GRAM)
                around = text[first:start + length]
                key = (anchor, xxh3_64_intdigest(around) - (1 << 63))
                fresh = seen.setdefault(key, len(rows)) == len(rows)
                rows.append((*key, doc_id, first, around if fresh else None))
                latest.append(doc_id)
                latest[seen[key]] = doc_id
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.int64()] * 4 + [pa.binary()]
        return pa.table([*map(pa.array, columns, kinds), pa.array(latest, pa.int64())],
                        ["anchor", "piece", "doc_id", "start", "around", "latest"])

    # the first row of a piece in its block, that of the earliest document, carries the text
    shared = _shared_anchors(blocks, copies, length, shares).unionByName(copies, allowMissingColumns=True)
    found = blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(
        surround, "anchor long, piece long, doc_id long, start long, around binary, latest long")
    with freed_shuffles(docs.sparkSession):
        ws.overwrite(found, "surroundings")
    places = ws.read("surroundings")
    pieces = places.where("around IS NOT NULL").select("anchor", "piece", "doc_id", "latest", "around")
    tasks = max(1, math.ceil(pieces.count() / task_texts))

    def scan(table: pa.Table) -> pa.Table:
        held: dict[tuple[int, int], list] = {}
        for anchor, piece, doc_id, latest, around in zip(*(c.to_pylist() for c in table.columns[1:]), strict=True):
            one = held.setdefault((anchor, piece), [doc_id, latest, around])
            one[:2] = min(one[0], doc_id), max(one[1], latest)
        variants = Counter(anchor for anchor, _ in held)
        several = [key for key in held if variants[key[0]] > 1]
        least = [held[key][0] for key in several]
        earlier = defaultdict(list)
        for size, found in maximal_repeats([held[key][2] for key in several], length):
            earliest = min(least[i] for i, _ in found)
            for i, j in found:
                if earliest < least[i]:
                    earlier[several[i]].append((j, j + size))
        rows = [(*key, first, past, held[key][0] - 1) for key, ranges in earlier.items() for first, past in _merged(ranges)]
        # a piece that several documents share repeats as a whole in all but the first
        rows += [(*key, 0, len(around), first) for key, (first, last, around) in held.items() if first < last]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor", "piece", "first", "past", "after"])

    repeats = pieces.select(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"), "*").groupBy("task").applyInArrow(
        scan, "anchor long, piece long, first long, past long, after long")
    gone = places.select("anchor", "piece", "doc_id", "start").join(repeats, ["anchor", "piece"]).where("after < doc_id").select(
        "doc_id", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("past")).alias("past"))
    return gone.unionByName(copied.where(F.col("size") >= length).select("doc_id", F.lit(0).cast("long").alias("first"), F.col("size").alias("past")))


def cut_ranges(text: bytes, ranges: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the ranges, and the number of stretches removed."""
    kept, at, spans = [], 0, 0
    for first, past in sorted(ranges):
        if first > at or not spans:
            kept.append(text[at:first])
            spans += 1
        at = max(at, past)
    return b"".join([*kept, text[at:]]), spans


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id``, ``kept`` (bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` of every document.

    Every byte goes that lies in a string of ``length`` bytes that also starts in
    a document with a smaller ``doc_id``, judged on the texts as they came in.
    Null texts are empty.  Rows without an id stay whole and repeat nothing;
    rows that share an id are one document and don't repeat each other.
    """
    ws = Workspace.fresh(docs.sparkSession, "repeats")
    found = find_repeats(docs, length, ws).distinct().groupBy(F.col("doc_id").alias("cut_id")).agg(
        F.collect_list(F.struct("first", "past")).alias("ranges"))
    with freed_shuffles(docs.sparkSession):
        ws.overwrite(found, "ranges")
    ranges = ws.read("ranges")

    @F.pandas_udf("struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, ranges, strict=True):
            text = text or b""
            kept, spans = cut_ranges(text, [] if found is None else [(r["first"], r["past"]) for r in found])
            rows.append((kept, len(text), len(text) - len(kept), spans))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return rows.join(ranges, rows.doc_id == ranges.cut_id, "left").select(
        "doc_id", cut("text", "ranges").alias("cut")).select("doc_id", "cut.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents of a folder without strings of 50 bytes from earlier ones."""
    return remove_repeats(scan_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

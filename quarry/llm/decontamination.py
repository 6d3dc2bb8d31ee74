"""Detection of evaluation passages in training documents.

The evaluation items are cut into windows of consecutive normalised words.
Their hashes are broadcast with the items' text; every document's own windows are
looked up among them, and hits are compared with the text.  Words are runs of ASCII letters and digits and of any other character
beyond ASCII, in lower case.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from xxhash import xxh3_64_intdigest

from quarry.sinks import Workspace
from quarry.sources import scan_table

# Byte table: lower case for A-Z, digits, letters and UTF-8 bytes as they are, a space for the rest.
NORMALISED = bytes(b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256)).lower()
MATCH = "struct<n_words:bigint,hits:array<struct<first:bigint,past:bigint>>,items:array<string>>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(NORMALISED).split()


class Windows:
    """The items' windows of one length: sorted hashes, and where each window stands in the items' text."""

    def __init__(self, text: bytes, hashes: np.ndarray, items: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        order = np.lexsort((items, hashes))
        hashes, items, starts, ends = (c[order] for c in (hashes, items, starts, ends))
        # a window that an item repeats counts once
        fresh = np.ones(len(hashes), bool)
        for i in np.flatnonzero((hashes[1:] == hashes[:-1]) & (items[1:] == items[:-1])).tolist():
            fresh[i + 1] = text[starts[i]:ends[i]] != text[starts[i + 1]:ends[i + 1]]
        self.text = text
        self.hashes, self.items, self.starts, self.ends = (c[fresh] for c in (hashes, items, starts, ends))

    def look_up(self, texts: list[bytes]) -> Iterator[tuple[int, int]]:
        """Number of each text that is a window, and the number of each item that has it."""
        hashes = np.fromiter(map(xxh3_64_intdigest, texts), np.uint64, len(texts))
        first = np.searchsorted(self.hashes, hashes)
        held = first < len(self.hashes)
        held[held] = self.hashes[first[held]] == hashes[held]
        for i in np.flatnonzero(held).tolist():
            at = int(first[i])
            while at < len(self.hashes) and self.hashes[at] == hashes[i]:
                # equal hashes are only a hint
                if self.text[self.starts[at]:self.ends[at]] == texts[i]:
                    yield i, int(self.items[at])
                at += 1


def item_windows(items: list[tuple[str, bytes]], size: int) -> tuple[list[str], dict[int, Windows]]:
    """The items' ids, and their windows by length; a shorter item is one window."""
    parts: list[bytes] = []
    found: dict[int, list[tuple[np.ndarray, ...]]] = defaultdict(list)
    at = 0
    for number, (_, text) in enumerate(items):
        words = words_of(text)
        joined = b" ".join(words)
        if words:
            length = min(size, len(words))
            sizes = np.fromiter(map(len, words), np.int64, len(words))
            ends = np.cumsum(sizes + 1) - 1
            starts, ends = (ends - sizes)[:len(words) - length + 1], ends[length - 1:]
            hashes = np.fromiter((xxh3_64_intdigest(joined[a:b]) for a, b in zip(starts.tolist(), ends.tolist(), strict=True)),
                                 np.uint64, len(starts))
            found[length].append((hashes, np.full(len(starts), number, np.int32), starts + at, ends + at))
        parts.append(joined)
        at += len(joined)
    whole = b"".join(parts)
    return [item_id for item_id, _ in items], {
        length: Windows(whole, *map(np.concatenate, zip(*rows, strict=True))) for length, rows in found.items()}


def match_windows(text: bytes | None, ids: list[str], windows: dict[int, Windows]) -> dict:
    """Number of words, word ranges covered by occurring windows, and their items."""
    words = words_of(text)
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths).tolist(), ends.tolist()
    hits, items = set(), set()
    for length, known in windows.items():
        for first in range(0, len(words) - length + 1, 1 << 16):
            past = min(first + (1 << 16), len(words) - length + 1)
            for i, item in known.look_up([joined[a:b] for a, b in zip(starts[first:past], ends[first + length - 1:past + length - 1])]):
                hits.add((first + i, first + i + length))
                items.add(ids[item])
    return {"n_words": len(words), "hits": [{"first": a, "past": b} for a, b in sorted(hits)], "items": sorted(items)}


def _matcher(items: DataFrame, size: int) -> Column:
    rows = items.collect()
    windows = items.sparkSession.sparkContext.broadcast(
        item_windows([(r[0], bytes(r[1])) for r in rows], size))

    @F.pandas_udf(MATCH)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([match_windows(t, *windows.value) for t in texts], columns=["n_words", "hits", "items"])

    return scan(F.col("text").cast("binary"))


def _covered(hits: Column) -> Column:
    """Number of words in the union of the ranges."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("past"))
    return F.aggregate(F.array_sort(hits), start, lambda acc, hit: F.struct(
        (acc["n"] + F.greatest(F.lit(0), hit["past"] - F.greatest(acc["past"], hit["first"]))).alias("n"),
        F.greatest(acc["past"], hit["past"]).alias("past")), lambda acc: acc["n"])


def find_contamination(docs: DataFrame, benchmark: DataFrame, size: int = 13, one_in: int = 20,
                       broadcast_bytes: int = 64 << 20) -> DataFrame:
    """The documents with a struct column ``contamination`` beside their own columns.

    Its fields: ``n_words``; ``n_hit``, the words inside any occurrence of an
    item's window of ``size`` words; ``items``, the ids of those items as sorted
    text; ``contaminated``, whether at least one word in ``one_in`` is hit.

    The items are broadcast while their text is below ``broadcast_bytes``.  A
    larger benchmark is cut into slices below that size and the documents are
    scanned once per slice.  Null texts and items have no words; items without
    an id are matched under the empty id; a repeated row is judged like its
    twin.  A column of the documents called ``contamination`` is replaced.
    """
    known = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                             F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    total = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = max(1, math.ceil(total / broadcast_bytes))
    columns = [c for c in docs.columns if c != "contamination"]
    if slices == 1:
        found = docs.withColumn("contamination", _matcher(known, size))
    else:
        ws = Workspace.fresh(docs.sparkSession, "contamination")
        found = docs.withColumn("contamination", F.lit(None).cast(MATCH))
        for i in range(slices):
            part = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i)
            found = found.withColumn("more", _matcher(part, size)).select(*columns, F.struct(
                F.col("more.n_words").alias("n_words"),
                F.concat(F.coalesce("contamination.hits", F.array()), "more.hits").alias("hits"),
                F.array_union(F.coalesce("contamination.items", F.array()), "more.items").alias("items"),
            ).alias("contamination"))
            ws.overwrite(found, f"slice_{i}")
            found = ws.read(f"slice_{i}")
    n_words, n_hit = F.col("contamination.n_words"), _covered(F.col("contamination.hits"))
    return found.select(*columns, F.struct(
        n_words.alias("n_words"), n_hit.alias("n_hit"), F.array_sort("contamination.items").alias("items"),
        ((n_hit > 0) & (n_hit * one_in >= n_words)).alias("contaminated")).alias("contamination"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 13, one_in: int = 20) -> DataFrame:
    """The documents of which less than one word in ``one_in`` is evaluation text."""
    found = find_contamination(docs.select(F.struct("*").alias("row"), "text"), benchmark, size, one_in)
    return found.where(~F.col("contamination.contaminated")).select("row.*")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder, how much of its text comes from the benchmark items."""
    found = find_contamination(scan_table(spark, folder, "documents").select("doc_id", "text"),
                               scan_table(spark, folder, "benchmark"))
    return found.select("doc_id", "contamination.*").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")

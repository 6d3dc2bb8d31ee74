"""Drawing the documents that look most like a target collection.

Texts are described by how often their runs of one to three words fall into each
of a fixed number of hash buckets.  A bucket's gain compares its share in the
target with its share in all documents; the gains lie in an array, and a
document's weight is the sum of the entries that its word runs point to.  Random
numbers of a Gumbel distribution, drawn from a hash of the id and added to the
weights, turn the highest scores into a weighted sample without replacement.

The score that divides drawn from other documents is found by weighted medians
of medians.  Each round takes the median row of every partition and, among
these, the one in the middle when each counts as many rows as are left in its
partition.  At least a quarter of the remaining rows lie on either side of it, so
counting one side discards a quarter or more.  No partition is ever sorted
against another, and only the winners are put in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.llm.decontamination import words_of
from quarry.sinks import Workspace
from quarry.sources import scan_table

BUCKETS = 10_000


def feature_buckets(words: list[bytes], longest: int = 3, buckets: int = BUCKETS, piece: int = 1 << 17) -> Iterator[np.ndarray]:
    """The bucket of every run of one to ``longest`` words, joined by spaces: CRC-32 modulo ``buckets``.

    They come in arrays, each for the runs that start in one ``piece`` of the words.
    """
    for first in range(0, len(words), piece):
        hashes = list(map(crc32, words[first:first + piece]))
        found, spaced = hashes[:], [b" " + w for w in words[first + 1:first + piece + longest - 1]]
        for size in range(longest - 1):
            # a run's hash goes on from that of the run without its last word
            hashes = list(map(crc32, spaced[size:], hashes))
            found += hashes
        yield np.array(found, np.uint32) % np.uint32(buckets)


def bucket_counts(texts: DataFrame, longest: int = 3, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, size = np.zeros(buckets, np.int64), [np.zeros(0, np.uint32)], 0
        for batch in batches:
            for text in batch.column(0):
                for found in feature_buckets(words_of(text.as_py()), longest, buckets):
                    waiting.append(found)
                    size += len(found)
                    if size > 1 << 20:
                        total += np.bincount(np.concatenate(waiting), minlength=buckets)
                        waiting, size = waiting[:1], 0
        total += np.bincount(np.concatenate(waiting), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(total[held])], ["bucket", "n"])

    rows = (texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(buckets, np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of each bucket's share in the target over that in the source, rounded down.

    Every bucket counts one more than it holds, so an unseen one has a share too.
    """
    all_source, all_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def _noise(doc_id: Column, seed: int) -> Column:
    """Thousand times a Gumbel number that depends on the id and the seed alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    return F.floor(-1000 * F.log(-F.log((F.conv(digits, 16, 10).cast("double") + 0.5) / 2.0 ** 32)))


def cutoff(keys: DataFrame, count: int, ws: Workspace, rest: int = 1 << 16) -> tuple[int, ...]:
    """The key in place ``count`` (from 1) of the ascending order of all rows.

    ``keys`` has whole-number columns without nulls, whose combinations are
    unique.  Once no more than ``rest`` rows are left, they are sorted at once.
    """
    names = keys.columns

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = list(zip(*([c.to_numpy() for c in b.columns] for b in batches), strict=True))
        if columns:
            columns = [np.concatenate(c) for c in columns]
            middle = np.lexsort(columns[::-1])[(len(columns[0]) - 1) // 2]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in (*(c[middle] for c in columns), len(columns[0]))],
                                             [*names, "n"])

    def upto(pivot: tuple[int, ...]) -> Column:
        """Rows that do not come after the pivot."""
        return F.struct(*names) <= F.struct(*[F.lit(x).cast("long") for x in pivot])

    stored = left = keys.count()
    while left > rest:
        found = sorted(tuple(r) for r in keys.mapInArrow(medians, ", ".join(f"{c} long" for c in [*names, "n"])).collect())
        heavy = np.cumsum([r[-1] for r in found])
        pivot = found[int(np.searchsorted(heavy, (heavy[-1] + 1) // 2))][:-1]
        before = keys.where(upto(pivot)).count()
        if count <= before:
            keys, left = keys.where(upto(pivot)), before
        else:
            keys, left, count = keys.where(~upto(pivot)), left - before, count - before
        if 4 * left < stored:
            # later rounds read what is left, not the whole table
            ws.overwrite(keys, f"left_{left}")
            keys, stored = ws.read(f"left_{left}"), left
    return tuple(sorted(map(tuple, keys.collect()))[count - 1])


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                     rest: int = 1 << 16, task_rows: int = 1 << 20) -> DataFrame:
    """The documents with a struct column ``importance``; of those long enough, ``percent`` in a hundred are drawn.

    Its fields: ``n_words``; ``n_features``, the word runs; ``weight``, the sum of
    their gains; ``score``, the weight with random noise; ``rank``, from 1, by
    falling score and then by ``doc_id``, or null for a document that is not
    drawn.  Only documents of ``min_words`` or more count and are drawn.

    ``target`` has a column ``text``.  A null or empty text has no words and
    weight 0.  Rows without a ``doc_id`` share their noise and come last among
    equals; repeated rows are drawn one by one.  The text itself is left out;
    other columns stay, and one called ``importance`` is replaced.  ``rest`` and
    ``task_rows`` bound the rows that the driver and one task put in order.
    """
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(docs), bucket_counts(target)))
    fields = ["n_words", "n_features", "weight"]

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = gains.value
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                held = [(len(found), int(gain[found].sum())) for found in feature_buckets(words)]
                rows.append((len(words), sum(n for n, _ in held), sum(weight for _, weight in held)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("own"), batch.column("doc_id"), *columns], ["own", "doc_id", *fields])

    ws = Workspace.fresh(docs.sparkSession, "importance")
    own = docs.select(F.struct(*[c for c in docs.columns if c not in ("text", "importance")]).alias("own"),
                      F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    schema = own.select("own", "doc_id", *[F.lit(0).cast("long").alias(f) for f in fields]).schema
    # stored, as a recomputed row may get another number
    ws.overwrite(own.mapInArrow(weigh, schema).withColumn("score", F.col("weight") + _noise(F.col("doc_id"), seed))
                 .withColumn("row", F.monotonically_increasing_id()), "scored")
    scored = ws.read("scored")
    # ascending, unique and without nulls
    order = [-F.col("score"), F.col("doc_id").isNull().cast("long"), F.coalesce("doc_id", F.lit(0)), F.col("row")]
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    importance = lambda rank: F.struct("n_words", "n_features", "weight", "score", rank.cast("long").alias("rank")).alias("importance")
    if not drawn:
        return scored.select("own.*", importance(F.lit(None)))
    last = cutoff(scored.where(long_enough).select(*[c.alias(f"k{i}") for i, c in enumerate(order)]), drawn, ws, rest)
    wins = long_enough & (F.struct(*order) <= F.struct(*[F.lit(x).cast("long") for x in last]))
    # winners in ranges of the order, numbered within each range after the rows of the ranges before
    parts = math.ceil(drawn / task_rows)
    ws.overwrite(scored.where(wins).repartitionByRange(parts, *order).withColumn("part", F.spark_partition_id()), "winners")
    winners = ws.read("winners")
    counts = winners.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.row_number().over(Window.partitionBy("part").orderBy(*order))
    ranked = winners.join(F.broadcast(before), "part").withColumn("rank", rank)
    return scored.where(~wins).select("own.*", importance(F.lit(None))).unionByName(
        ranked.select("own.*", importance(F.col("rank"))))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of all documents of a folder; one in twenty is drawn for its likeness to the benchmark."""
    drawn = draw_like_target(scan_table(spark, folder, "documents").select("doc_id", "text"), scan_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", *[f"importance.{f}" for f in ("n_features", "weight", "score", "rank")])

"""Shards of equal row counts that each match the mixture of sources.

The rows of every source are put in a seeded random order; a row's place in it,
divided by the size of the source, is its fractional rank.  Sorting all rows by
that rank interleaves the sources in proportion, so any stretch of the order
holds the mixture, and cutting it evenly gives the shards.

No source and no stretch is sorted in one task: rows are numbered within
buckets of their sort value, and the bucket counts, added up, give the number of
rows before each bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quarry.sinks import Workspace
from quarry.sources import scan_table


def _number(rows: DataFrame, share: str, buckets: int, order: list[str], by: list[str]) -> DataFrame:
    """Add ``place``: the row's number, from 0, in the order of ``share`` (0 to 1) within ``by``."""
    dealt = rows.withColumn("bucket", F.least(F.lit(buckets - 1), F.floor(F.col(share) * buckets)))
    counts = dealt.groupBy(*by, "bucket").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*by).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(*by, "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*by, "bucket").orderBy(share, *order)
    return (dealt.withColumn("row", F.row_number().over(within) - 1)
            .join(before, [*by, "bucket"])
            .withColumn("place", F.col("before") + F.col("row")).drop("bucket", "before", "row"))


def interleave_shards(docs: DataFrame, shards: int = 8, seed: int = 42, bucket_rows: int = 50_000) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the text's UTF-8 bytes plus one.  Row counts of shards differ by
    one at most, and of each source by a few rows.  ``bucket_rows`` is the mean
    number of rows that one task sorts together.  Rows without a source form a
    source of their own; null texts count as empty; repeated rows are dealt like
    any others, in an order that does not matter as they are equal.
    """
    ws = Workspace.fresh(docs.sparkSession, "shards")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("stratum"), "source",
                       (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))
    # repeated ids are told apart by their text, so that they spread as well
    drawn = F.xxhash64(F.lit(seed), "stratum", "doc_id", "text_crc32")
    ws.overwrite(rows.withColumn("draw", F.shiftrightunsigned(drawn, 11) / F.lit(float(1 << 53))), "rows")
    rows = ws.read("rows")
    total = rows.count()
    buckets = max(1, math.ceil(total / bucket_rows))
    ties = ["doc_id", "text_crc32", "size"]
    ranked = _number(rows, "draw", buckets, ties, ["stratum"]).join(
        rows.groupBy("stratum").agg(F.count(F.lit(1)).alias("stratum_rows")), "stratum")
    ws.overwrite(ranked.withColumn("rank", (F.col("place") + 0.5) / F.col("stratum_rows")).drop("place"), "ranked")
    ordered = _number(ws.read("ranked").withColumn("all", F.lit(0)), "rank", buckets, ["stratum", *ties], ["all"])
    # shard s takes the places from ceil(s * total / shards) on
    shard = F.floor(F.col("place") * shards / F.lit(max(1, total)))
    first = F.ceil(F.col("shard") * total / F.lit(shards))
    return (ordered.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("place") - first).cast("long"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder dealt to shards 0 to 7, whose row counts differ by one at most."""
    return interleave_shards(scan_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

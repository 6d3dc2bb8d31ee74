"""Secret scans over all versions of texts, kept in a ledger.

Texts are addressed by their SHA-256.  The ledger records for each such blob and
each version of a rule where the rule found a secret, so a later scan reads only
pairs it has not seen, however many paths or historical versions hold the blob.
Findings are joined back to every row that carries it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.sinks import Workspace
from quarry.sources import scan_table


class Rule(NamedTuple):
    """A secret pattern; a match counts if its ``group`` has ``least`` characters."""

    kind: str
    version: int
    pattern: str
    group: int
    least: int


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
)


def _scan(blobs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of ``blobs`` (``blob``, ``text`` and ``kinds``, the rules to apply).

    The text between the matches and the matches themselves, laid end to end,
    give each match's place in code points.
    """
    def matches(rule: Rule) -> Column:
        pattern = F.lit(rule.pattern)
        found = F.zip_with(F.regexp_extract_all("text", pattern, F.lit(0)),
                           F.regexp_extract_all("text", pattern, F.lit(rule.group)),
                           lambda whole, part: F.struct(F.length(whole).alias("size"),
                                                        (F.length(part) >= rule.least).alias("kept")))
        gaps = F.slice(F.transform(F.split("text", rule.pattern, -1), F.length), F.lit(1), F.size(found))
        # most texts hold no match and are not cut into parts at all
        return F.when(F.array_contains("kinds", rule.kind), F.struct(
            F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
            F.when(F.col("text").rlike(rule.pattern), F.arrays_zip(gaps.alias("gap"), found.alias("match")))
            .alias("matches")))

    scanned = (blobs.withColumn("copy", F.monotonically_increasing_id())
               .select("copy", "blob", F.explode(F.array_compact(F.array(*[matches(r) for r in rules]))).alias("scan"))
               .select("copy", "blob", "scan.kind", "scan.version", F.posexplode_outer("scan.matches").alias("i", "m")))
    so_far = Window.partitionBy("copy", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    span = F.struct((F.col("past") - F.col("m.match.size")).alias("first"), "past")
    return (scanned.withColumn("past", F.sum(F.col("m.gap") + F.col("m.match.size")).over(so_far))
            .groupBy("blob", "kind", "version")
            .agg(F.sort_array(F.collect_set(F.when(F.col("m.match.kept"), span))).alias("spans")))


def _addressed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("path"),
                       F.sha2(text.cast("binary"), 256).alias("blob"), text.alias("text"))


def find_secrets(docs: DataFrame, ledger: Workspace | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, ``blob`` and ``findings`` of every row of ``docs`` (``doc_id``, ``text``).

    ``findings`` is an array of ``first``, ``rule``, ``past``, ``kind``: the
    matched stretches in code points, the end exclusive, by start and then by the
    order of ``rules``.  ``docs`` may hold every historical version of a path.

    With a ``ledger`` from an earlier run, only blobs that a rule version has not
    seen are scanned, and the ledger is extended; one job may extend it at a
    time.  Of the rows that hold an unseen blob, one sends its text to the scan.
    Null texts are empty; repeated rows and rows without an id are reported as
    they come; an empty text has an empty array.
    """
    ledger = ledger or Workspace.fresh(docs.sparkSession, "secrets")
    run = Workspace.fresh(docs.sparkSession, "secret-scan")
    run.overwrite(_addressed(docs).drop("text"), "addresses")
    addresses = run.read("addresses")
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    pairs = addresses.groupBy("blob").agg(F.min("path").alias("path")).select(
        "blob", "path", F.explode(wanted).alias("rule")).select("blob", "path", "rule.*")
    if ledger.exists("ledger"):
        pairs = pairs.join(ledger.read("ledger"), ["blob", "kind", "version"], "left_anti")
    unseen = pairs.groupBy("blob", "path").agg(F.collect_set("kind").alias("kinds"))
    ledger.append(_scan(_addressed(docs).join(unseen.hint("shuffle_hash"), ["blob", "path"]), rules), "ledger")

    place = F.coalesce(*[F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), i)
                         for i, r in enumerate(rules)])
    found = (ledger.read("ledger").withColumn("rule", place).where("rule IS NOT NULL AND size(spans) > 0")
             .select("blob", "kind", "rule", F.explode("spans").alias("span"))
             .groupBy("blob").agg(F.sort_array(F.collect_set(
                 F.struct("span.first", "rule", "span.past", "kind"))).alias("findings")))
    none = F.array().cast(found.schema["findings"].dataType)
    return addresses.join(found, "blob", "left").select("doc_id", "blob", F.coalesce("findings", none).alias("findings"))


def redact_secrets(docs: DataFrame, mask: str = "[REDACTED]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows with every finding in ``text`` replaced by ``mask``; touching and overlapping ones by one."""
    found = (find_secrets(docs, rules=rules).where(F.size("findings") > 0)
             .groupBy("blob").agg(F.first("findings").alias("findings")).withColumnRenamed("blob", "found_blob"))
    start = F.struct(F.lit(0).cast("long").alias("past"), F.lit("").alias("text"))
    columns = F.struct("*")
    rows = docs.select(columns.alias("row"), F.sha2(F.coalesce(F.col("text"), F.lit("")).cast("binary"), 256).alias("row_blob"))
    rows = rows.join(found, F.col("row_blob") == F.col("found_blob"), "left")
    text = F.col("row.text")

    def cover(done: Column, finding: Column) -> Column:
        gap = finding["first"] - done["past"]
        opens = (gap > 0) | (done["text"] == "")
        return F.struct(F.greatest(done["past"], finding["past"]).alias("past"), F.when(opens, F.concat(
            done["text"], F.substring(text, done["past"] + 1, gap), F.lit(mask))).otherwise(done["text"]).alias("text"))

    clean = F.aggregate("findings", start, cover,
                        lambda done: F.concat(done["text"], F.substring(text, done["past"] + 1, F.length(text))))
    return rows.select(*[F.coalesce(F.when(F.col("findings").isNotNull(), clean), text).alias(c) if c == "text"
                         else F.col("row")[c].alias(c) for c in docs.columns])


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a folder, the numbers of secrets by kind and where they are."""
    found = find_secrets(scan_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["first"], f["past"])), ",")
    return found.select("doc_id", *[count(r.kind) for r in RULES], F.sha2(spans, 256).alias("base_sha256"),
                        spans.alias("spans"))

"""Returns logistics: dirty item scans -> staged scans -> pallet dimension, item fact,
pallet history, checks and audits.

Each load re-sends every item of every pallet it covers with the pallet's
status at that time, so a (pallet, item) appears once per load; staging
keeps its latest scan.  One consolidation pallet can hold a large share of
all rows: every step keys on (pallet, item) or aggregates with map-side
partial aggregation, so no task receives a whole pallet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import (DoubleType, StringType, StructField, StructType,
                               TimestampNTZType, TimestampType)

from quarry.functions import (clean_text, duration_seconds, null_if_before, repair_sign)
from quarry.operators.history import scd2_replay
from quarry.operators.quality import Check, accepted_values, check_report, not_null, relationship, unique
from quarry.operators.relational import latest_per_key

SCANS_SCHEMA = StructType([
    StructField("load_carrier_id", StringType()), StructField("origin_site", StringType()),
    StructField("site_type", StringType()), StructField("carrier_status", StringType()),
    StructField("dispatch_timestamp", TimestampNTZType()),
    StructField("arrived_timestamp", TimestampNTZType()),
    StructField("carrier_comments", StringType()), StructField("item_id", StringType()),
    StructField("item_category", StringType()), StructField("incoming_quality", StringType()),
    StructField("assessed_grade", StringType()), StructField("quality_note", StringType()),
    StructField("weight_kg", DoubleType()), StructField("routed_destination", StringType()),
    StructField("loaded_at", TimestampType()),
])
SCAN_COLUMNS = SCANS_SCHEMA.fieldNames()
SCAN_KEY = ["load_carrier_id", "item_id"]

STG_COLUMNS = ["load_carrier_id", "dispatch_date", "carrier_status", "comments", "site", "type",
               "item_id", "source_channel", "source_quality", "condition", "destination_quality",
               "destination_channel", "weight_kg", "inbound_date", "transit_seconds"]
PALLET_GROUP = ["load_carrier_id", "dispatch_date", "carrier_status", "comments", "site", "type",
                "inbound_date", "transit_seconds"]
SNAPSHOT_COLUMNS = ["load_carrier_id", "dispatch_date", "carrier_status", "comments", "site",
                    "inbound_date"]
SNAPSHOT_CHECKS = ["carrier_status", "comments", "inbound_date"]
GRADES = ["A", "B", "C", "D"]


def scan_order(df: DataFrame) -> list[Column]:
    """Latest scan first: dispatch time, then load time (NULLs first), then the
    remaining columns ascending with NULLs first, so the pick is deterministic."""
    rest = [F.col(c).asc_nulls_first() for c in SCAN_COLUMNS
            if c not in ("dispatch_timestamp", "loaded_at") and c in df.columns]
    return [F.col("dispatch_timestamp").desc_nulls_first(), F.col("loaded_at").desc_nulls_first(),
            *rest]


def clean_scans(scans: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Row-wise cleaning and renames of staging, without the latest-scan pick."""
    inbound = null_if_before(F.col("arrived_timestamp"), F.col("dispatch_timestamp"))
    return scans.select(*keep,
        "load_carrier_id",
        F.col("dispatch_timestamp").alias("dispatch_date"),
        "carrier_status",
        clean_text("carrier_comments").alias("comments"),
        clean_text("origin_site", lower=False).alias("site"),
        F.col("site_type").alias("type"),
        "item_id",
        F.col("item_category").alias("source_channel"),
        F.col("incoming_quality").alias("source_quality"),
        clean_text("quality_note").alias("condition"),
        F.col("assessed_grade").alias("destination_quality"),
        F.col("routed_destination").alias("destination_channel"),
        repair_sign("weight_kg").alias("weight_kg"),
        inbound.alias("inbound_date"),
        duration_seconds(F.col("dispatch_timestamp"), inbound).cast("bigint").alias("transit_seconds"),
    )


def stg_inbound_packages(scans: DataFrame) -> DataFrame:
    """Latest scan per (pallet, item), cleaned: trimmed text, repaired weights and
    arrivals, transit time in seconds."""
    latest = latest_per_key(scans.select(*SCAN_COLUMNS), SCAN_KEY, scan_order(scans))
    return clean_scans(latest)


def dim_load_carriers(stg: DataFrame) -> DataFrame:
    """Item count and exact total weight per pallet and attribute combination."""
    return stg.groupBy(*PALLET_GROUP).agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum(F.col("weight_kg").cast("decimal(28,10)")).cast("decimal(38,2)").alias("total_weight_kg"))


def fact_processed_items(stg: DataFrame) -> DataFrame:
    """One row per staged item with its pallet, channels, grades and weight."""
    return stg.select("item_id", "load_carrier_id", "source_channel", "source_quality", "condition",
                      "destination_quality", "destination_channel", "weight_kg")


def staging_checks(stg: DataFrame) -> DataFrame:
    """Declared checks on staged scans; the grade check only warns, above 10 values."""
    name = "stg_inbound_packages"
    return check_report({name: stg}, [
        Check("unique_item_id", name, "item_id", unique()),
        Check("not_null_item_id", name, "item_id", not_null()),
        Check("not_null_load_carrier_id", name, "load_carrier_id", not_null()),
        Check("accepted_values_destination_quality", name, "destination_quality", accepted_values(GRADES),
              warn_above=10, error_above=None),
    ])


def mart_checks(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """Declared key checks on the pallet dimension and the item fact."""
    return check_report({"dim_load_carriers": dim, "fact_processed_items": fact}, [
        Check("unique_dim_load_carrier_id", "dim_load_carriers", "load_carrier_id", unique()),
        Check("not_null_dim_load_carrier_id", "dim_load_carriers", "load_carrier_id", not_null()),
        Check("unique_fact_item_id", "fact_processed_items", "item_id", unique()),
        Check("not_null_fact_item_id", "fact_processed_items", "item_id", not_null()),
        Check("relationship_fact_load_carrier_id", "fact_processed_items", "load_carrier_id",
              relationship("dim_load_carriers", "load_carrier_id")),
    ])


def double_scans(scans: DataFrame) -> DataFrame:
    """Every copy of the rows that stand more than once.

    Counting hashes first leaves only rows with a repeated hash to be compared column by column.
    """
    digest = F.xxhash64(*SCAN_COLUMNS).alias("digest")
    repeated = scans.select(digest).groupBy("digest").count().where("count > 1").select("digest")
    copies = scans.select(*SCAN_COLUMNS, digest).join(repeated, "digest", "left_semi").groupBy(*SCAN_COLUMNS).count().where("count > 1")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1), "count"))).select(*SCAN_COLUMNS)


def scan_anomalies(scans: DataFrame) -> DataFrame:
    """One row per raw scan and defect it shows; every copy of a double scan is flagged."""
    flags = [
        ("padded_site", F.col("origin_site").rlike("^ | $")),
        ("arrival_before_dispatch", F.col("arrived_timestamp") < F.col("dispatch_timestamp")),
        ("customer_return_on_fc", (F.col("item_category") == "Customer Return")
         & (F.col("site_type") == "FC")),
        ("arrived_ungraded", (F.col("carrier_status") == "Arrived") & F.col("assessed_grade").isNull()),
        ("graded_in_transit", (F.col("carrier_status") == "In Transit")
         & F.col("assessed_grade").isNotNull()),
        ("note_on_cd", F.col("assessed_grade").isin("C", "D") & F.col("quality_note").isNotNull()),
        ("negative_weight", F.col("weight_kg") < 0),
    ]
    tags = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in flags]))
    return scans.select("load_carrier_id", "item_id", "loaded_at", F.explode(tags).alias("anomaly")).unionByName(
        double_scans(scans).select("load_carrier_id", "item_id", "loaded_at", F.lit("double_scan").alias("anomaly")))


def _allowed(grade: Column, source: Column, dest: Column) -> Column:
    return (F.when(grade.isNull(), dest == "Pending Assessment")
             .when(grade == "A", dest == "Outlet Store")
             .when(grade == "B", dest.isin("Outlet Store", "Overstock Partner"))
             .when(grade.isin("C", "D"), (dest == "Overstock Partner")
                   | ((dest == "Recycling Partner") & (source == "Vendor Defect")))
             .otherwise(F.lit(False)))


def grade_routing_issues(stg: DataFrame) -> DataFrame:
    """Items graded better than they arrived, or routed where their grade does not allow."""
    rank = lambda c: F.array_position(F.array(*[F.lit(g) for g in GRADES]), c)
    improved = (F.col("source_quality").isNotNull() & F.col("destination_quality").isNotNull()
                & (rank(F.col("destination_quality")) > 0) & (rank(F.col("source_quality")) > 0)
                & (rank(F.col("destination_quality")) < rank(F.col("source_quality"))))
    allowed = _allowed(F.col("destination_quality"), F.col("source_channel"),
                       F.col("destination_channel"))
    wrong = F.col("destination_channel").isNull() | ~F.coalesce(allowed, F.lit(False))
    issues = F.array_compact(F.array(F.when(improved, F.lit("grade_improved")),
                                     F.when(wrong, F.lit("wrong_destination"))))
    return stg.select("load_carrier_id", "item_id", "source_quality", "destination_quality",
                      "destination_channel", F.explode(issues).alias("issue"))


def transit_by_site(dim: DataFrame) -> DataFrame:
    """Per site and dispatch day: arrived pallets, transit hours, share of bad arrivals."""
    arrived = dim.where(F.col("carrier_status") == "Arrived")
    hours = F.col("transit_seconds") / 3600.0
    g = arrived.groupBy("site", F.to_date("dispatch_date").alias("dispatch_day")).agg(
        F.count_distinct("load_carrier_id").alias("pallets"),
        F.count_distinct(F.when(F.col("transit_seconds").isNotNull(), F.col("load_carrier_id")))
         .alias("valid_arrivals"),
        F.avg(hours).alias("avg_transit_hours"),
        F.max(hours).alias("max_transit_hours"))
    return g.withColumn("bad_arrival_share",
                        (F.col("pallets") - F.col("valid_arrivals")) / F.col("pallets"))


def item_pallet_conflicts(stg: DataFrame) -> DataFrame:
    """Items staged on two or more pallets, one row per (item, pallet)."""
    pairs = stg.where(F.col("item_id").isNotNull()).select(
        "item_id", "load_carrier_id", "dispatch_date", "carrier_status")
    pallets = F.count(F.lit(1)).over(Window.partitionBy("item_id"))
    return pairs.withColumn("pallets", pallets).where(F.col("pallets") >= 2)


# -- pallet history --------------------------------------------------------------------

def pallet_observations(scans: DataFrame) -> DataFrame:
    """One row per pallet and load time at which its snapshot row changes.

    Equivalent to taking, after every load t, the distinct pallet rows of
    staging over the scans loaded up to t, but computed in one pass:

    1. per (pallet, item, load) keep the best scan of that load;
    2. per (pallet, item), walking its loads in time order, a load's scan
       becomes the item's current scan when it ranks at least as high as
       every earlier one (dispatch time first, NULL highest);
    3. each change of an item's current pallet row adds +1 to the new row
       and -1 to the old one at that time; summing these per (pallet, row,
       time) is a partially aggregated group-by, so a huge pallet costs one
       row per distinct pallet row and time, not one per item;
    4. a running sum per (pallet, row) counts the items carrying the row;
       a row that becomes carried is an observation.  Two rows carried at
       once means the snapshot source holds the pallet twice, which fails
       the job, as it fails a snapshot run.
    """
    per_load = latest_per_key(scans.select(*SCAN_COLUMNS), [*SCAN_KEY, "loaded_at"],
                              scan_order(scans))
    item_w = Window.partitionBy(*SCAN_KEY).orderBy("loaded_at")
    rank = F.struct(F.col("dispatch_timestamp").isNull().alias("n"),
                    F.col("dispatch_timestamp").alias("d"))
    ranked = per_load.withColumn("__rank", rank).withColumn(
        "__best_before", F.max("__rank").over(item_w.rowsBetween(Window.unboundedPreceding, -1)))
    winners = ranked.where(F.col("__best_before").isNull()
                           | (F.col("__rank") >= F.col("__best_before")))
    cur = clean_scans(winners, keep=["loaded_at"]).select(
        "load_carrier_id", "item_id", "loaded_at",
        F.struct(*[F.col(c) for c in SNAPSHOT_COLUMNS]).alias("row"))
    prev = F.lag("row").over(item_w)
    cur = cur.withColumn("prev", prev)
    moved = F.col("prev").isNotNull() & ~F.col("prev").eqNullSafe(F.col("row"))
    plus = cur.where(F.col("prev").isNull() | moved).select(
        "load_carrier_id", "row", "loaded_at", F.lit(1).alias("d"))
    minus = cur.where(moved).select(
        "load_carrier_id", F.col("prev").alias("row"), "loaded_at", F.lit(-1).alias("d"))
    deltas = (plus.unionByName(minus).groupBy("load_carrier_id", "row", "loaded_at")
                  .agg(F.sum("d").alias("d")).where(F.col("d") != 0))
    row_w = Window.partitionBy("load_carrier_id", "row").orderBy("loaded_at")
    carried = deltas.withColumn("n", F.sum("d").over(
        row_w.rowsBetween(Window.unboundedPreceding, 0)))
    was = F.coalesce(F.lag("n").over(row_w), F.lit(0)) > 0
    events = carried.withColumn("e", F.when((F.col("n") > 0) & ~was, 1)
                                       .when((F.col("n") <= 0) & was, -1).otherwise(0)
                                ).where(F.col("e") != 0)
    pallet_w = Window.partitionBy("load_carrier_id").orderBy("loaded_at").rangeBetween(
        Window.unboundedPreceding, 0)
    msg = F.concat(F.lit("pallet appears twice in a snapshot source: "), F.col("load_carrier_id"))
    events = events.withColumn("rows_now", F.sum("e").over(pallet_w)).withColumn(
        "rows_now", F.when(F.col("rows_now") > 1, F.raise_error(msg)).otherwise(F.col("rows_now")))
    opened = events.where((F.col("e") == 1) & F.col("rows_now").isNotNull())
    return opened.select(*[F.col(f"row.{c}").alias(c) for c in SNAPSHOT_COLUMNS], "loaded_at")


def pallet_history(scans: DataFrame) -> DataFrame:
    """Final type-2 pallet history after a snapshot at every distinct load time."""
    return scd2_replay(pallet_observations(scans), ["load_carrier_id"], SNAPSHOT_CHECKS,
                       "loaded_at")


def pallet_snapshot_source(stg: DataFrame) -> DataFrame:
    """Distinct pallet rows of staging: the source of one snapshot run."""
    return stg.select(*SNAPSHOT_COLUMNS).distinct()


def quality_loss(stg: DataFrame) -> DataFrame:
    """Grade steps that items lose between source and destination, per site and channels."""
    grades = F.array(*[F.lit(g) for g in "ABCD"])
    source, destination = (F.array_position(grades, F.col(c)) for c in ("source_quality", "destination_quality"))
    steps = F.when((source > 0) & (destination > 0), destination - source)
    items = stg.select("site", "source_channel", "destination_channel", "weight_kg", steps.alias("steps"))
    return items.groupBy("site", "source_channel", "destination_channel").agg(
        F.count(F.lit(1)).alias("items"), F.count("steps").alias("graded_items"),
        F.count_if(F.col("steps") > 0).alias("downgraded_items"), F.avg("steps").alias("avg_steps_lost"),
        F.sum(F.when(F.col("steps") > 0, F.col("weight_kg").cast("decimal(28,10)"))).cast("double").alias("downgraded_weight_kg"))


def status_times(history: DataFrame, newest_load: dt.datetime | None) -> DataFrame:
    """How long pallets stay in a status, per site, from their versions.

    Versions in a row with the same status are one stay, which counts for the site
    of its last version.  Open stays are measured up to ``newest_load``.
    """
    order = Window.partitionBy("load_carrier_id").orderBy("valid_from")
    status = F.struct("carrier_status")
    starts = F.when(F.lag(status).over(order).eqNullSafe(status), 0).otherwise(1)
    stays = (history.withColumn("starts", starts).withColumn("stay", F.sum("starts").over(order))
             .groupBy("load_carrier_id", "stay", "carrier_status").agg(
                 F.min("valid_from").alias("start"), F.max_by(F.struct("valid_to", "site"), "valid_from").alias("last")))
    hours = lambda start, end: (F.unix_micros(end) - F.unix_micros(start)) / 3.6e9
    ended = F.col("last.valid_to").isNotNull()
    length = F.when(ended, hours("start", F.col("last.valid_to")))
    return stays.groupBy(F.col("last.site").alias("site"), "carrier_status").agg(
        F.count_if(ended).alias("ended_stays"), F.avg(length).alias("avg_hours"), F.max(length).alias("max_hours"),
        F.count_if(~ended).alias("open_stays"),
        F.max(F.when(~ended, hours("start", F.lit(newest_load).cast("timestamp")))).alias("longest_open_hours"))

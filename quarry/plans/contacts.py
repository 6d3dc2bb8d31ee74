"""Contact list cleaning: active records with tidy names and e-mail addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quarry.functions import normalize_email, title_case
from quarry.sources import scan_table


def active_contacts(records: DataFrame) -> DataFrame:
    """Keep status exactly 'active'; names in title case per letter run; e-mails lower-cased."""
    return records.where(F.col("status") == "active").select(
        "user_id", title_case("name").alias("name"), normalize_email("email").alias("email"), "status")


def active_contacts_query(spark: SparkSession, folder: str) -> DataFrame:
    return active_contacts(scan_table(spark, folder, "contact_records"))

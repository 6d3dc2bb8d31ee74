"""File readers: Parquet tables, CSV exports and JSON-lines landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def scan_table(spark: SparkSession, folder: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (``{folder}/{name}.parquet``).

    With a declared schema, only its columns are read and their types are
    checked against the files instead of trusting the footer.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_csv(spark: SparkSession, path: str, schema: StructType, time_zone: str = "UTC",
             multi_line: bool = False) -> DataFrame:
    """Read a CSV export with a header row and a declared schema.

    An empty field is NULL; surrounding spaces and tabs inside values are
    kept (Spark trims them by default).  Set ``multi_line`` for quoted values with
    line breaks; each file is then read by a single task.
    Timestamps are 'YYYY-MM-DD HH:MM:SS' with up to six fractional digits;
    instants without an offset are read in ``time_zone``.
    """
    return (spark.read.schema(schema)
            .option("timeZone", time_zone)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]")
            .csv(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV with a header, keeping spaces and writing NULL as an empty field."""
    (df.write.mode(mode)
       .option("header", True)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("emptyValue", '""')
       .option("nullValue", "")
       .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
       .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX")
       .csv(path))


def scan_json_records(spark: SparkSession, path: str, schema: StructType | None = None,
                      infer: bool = False) -> DataFrame:
    """Read JSON lines; columns follow the declared schema (inference only on request).

    Inferred columns come out sorted by name, and one odd record can change
    a type, so a schema is required unless ``infer`` is set.
    """
    if schema is None and not infer:
        raise ValueError("declare a schema, or pass infer=True")
    reader = (spark.read.option("mode", "FAILFAST")
              .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)

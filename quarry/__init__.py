"""quarry: Spark-native ELT operators and warehouse models.

The package turns raw landed tables (hourly weather readings, returns scans,
paged movie listings, warehouse stock extracts, contact lists) into tested
warehouse tables with DataFrame transforms that Catalyst can optimise:
keyed upserts, incremental loads, type-2 history and data-quality checks.

Layout:
    quarry.functions   column expressions (text, numbers, time, JSON)
    quarry.operators   DataFrame transforms (relational, merge, history, quality)
    quarry.sources     readers (files, JDBC, HTTP APIs on executors)
    quarry.sinks       table storage under a shared workspace folder
    quarry.plans       the warehouse models and whole-job entry points
    quarry.streaming   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

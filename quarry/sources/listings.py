"""A paged listing API as a Spark data source: ``spark.read.format("movie_listings")``."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Iterator

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType


class PageRange(InputPartition):
    """Pages that one task asks for."""

    def __init__(self, first: int, past: int):
        super().__init__((first, past))
        self.first, self.past = first, past


def listing_source(transport: Callable, columns: StructType) -> type[DataSource]:
    """A data source to register with ``spark.dataSource.register``.

    Options: ``url``; ``pages``, the number of pages (5); ``pages_per_task`` (1).
    Others are sent along as parameters.  A page that fails, or isn't JSON, gives no
    rows.  ``columns`` are filled by name from the results, ``page`` and
    ``loaded_at`` by the reader; lists and objects become JSON text.
    """
    names = columns.fieldNames()

    class Reader(DataSourceReader):
        def __init__(self, options: dict):
            options = dict(options)
            self.url, self.pages = options.pop("url"), int(options.pop("pages", 5))
            self.step, self.params = int(options.pop("pages_per_task", 1)), options
            self.loaded_at = dt.datetime.now(dt.timezone.utc)

        def partitions(self) -> list[PageRange]:
            return [PageRange(first, min(first + self.step, self.pages + 1)) for first in range(1, self.pages + 1, self.step)]

        def read(self, partition: PageRange) -> Iterator[tuple]:
            for page in range(partition.first, partition.past):
                status, body = transport(self.url, {**self.params, "page": page})
                try:
                    results = json.loads(body).get("results") if status == 200 else None
                except (ValueError, AttributeError):
                    results = None
                for row in results or []:
                    row = {**row, "page": page, "loaded_at": self.loaded_at}
                    yield tuple(json.dumps(v, separators=(",", ":"), ensure_ascii=False) if isinstance(v, (list, dict)) else v
                                for v in map(row.get, names))

    class Listings(DataSource):
        @classmethod
        def name(cls) -> str:
            return "movie_listings"

        def schema(self) -> StructType:
            return columns

        def reader(self, schema: StructType) -> DataSourceReader:
            return Reader(self.options)

    return Listings

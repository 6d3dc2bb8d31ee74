"""HTTP API extraction on executors.

Requests are rows of a DataFrame (pages, ids, stations); ``mapInPandas``
calls the transport for each request on the executors, so the work splits
across partitions and the API's rate limit can be shared by choosing the
partition count.  Answers are landed as text (``land_answers``) and parsed from
there with ``from_json`` and a declared schema.  Tasks may be retried: requests must be idempotent GETs, and every
call has a timeout.  A failed request drops only its own record.

The transport is an argument, any function of an address and parameters that
executors can unpickle; ``HttpTransport`` calls the network.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Mapping

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quarry.sinks import Batches, Workspace

# Executors may not have this package installed: ship this module's code (the
# request loop and the transports) by value with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_COLUMNS = "status int, body string"


class HttpTransport:
    """GET over HTTP with a timeout and an optional pause after each call."""

    def __init__(self, timeout: float = 10.0, headers: Mapping[str, str] | None = None,
                 pause: float = 0.0):
        self.timeout, self.headers, self.pause = timeout, dict(headers or {}), pause

    def __call__(self, url: str, params: Mapping[str, object]) -> tuple[int, str]:
        full = url + "?" + urllib.parse.urlencode({k: str(v) for k, v in params.items()})
        req = urllib.request.Request(full, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                status, body = resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            status, body = e.code, ""
        except (urllib.error.URLError, TimeoutError, OSError):
            status, body = 0, ""
        if self.pause:
            time.sleep(self.pause)
        return status, body


def fetch(requests: DataFrame, transport, url: str, param_cols: Mapping[str, str],
          fixed: Mapping[str, object] | None = None, partitions: int | None = None) -> DataFrame:
    """Call ``url`` once per request row; adds ``status`` and ``body`` columns.

    ``param_cols`` maps query parameter names to request columns; ``fixed``
    parameters are the same for every call.
    """
    fixed = dict(fixed or {})
    cols = list(requests.columns)
    reqs = requests.repartition(partitions) if partitions else requests

    def call(batches):
        for pdf in batches:
            status, body = [], []
            for rec in pdf.to_dict("records"):
                params = {**fixed, **{p: rec[c] for p, c in param_cols.items()}}
                s, b = transport(url, params)
                status.append(s)
                body.append(b)
            yield pdf.assign(status=pd.Series(status, dtype="int32"), body=body)

    schema = StructType([*requests.schema.fields,
                         *StructType.fromDDL(RESPONSE_COLUMNS).fields])
    return reqs.mapInPandas(call, schema).select(*cols, "status", "body")


def fetch_urls(requests: DataFrame, transport, url_col: str, partitions: int | None = None) -> DataFrame:
    """GET the address in ``url_col`` of every request row; adds ``status`` and ``body``."""
    return fetch(requests, lambda _, params: transport(params["url"], {}), "", {"url": url_col}, partitions=partitions)


def land_answers(ws: Workspace, answers: DataFrame, table: str) -> DataFrame:
    """Store the answers as they came, before anything parses them, and read these back.

    Later steps read the stored rows, so no action calls the API again.
    """
    batches = Batches(ws, table)
    stored = batches.append(answers, table)
    batches.commit()
    return stored

"""Records fetched from a REST service, one request per record, in parallel.

The record count is asked for once on the Spark driver; the record requests then
run on the executors, spread over a bounded number of tasks (which also caps
the request rate). Each response is a flat JSON object, parsed by Spark with
a declared schema. The API key travels in a request header only: it never
becomes a column and is never logged.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import materialize
from tillroll.sources.files import parse_json

Fetch = Callable[[str, dict[str, str]], bytes]


class FetchError(RuntimeError):
    """A request that still failed after its retries."""


def http_fetch(url: str, headers: dict[str, str], timeout: float = 30.0,
               retries: int = 3, backoff: float = 0.5) -> bytes:
    """GET ``url`` with ``headers``; retry failures a bounded number of times.

    A response outside 2xx counts as a failure. The error message names the
    URL but never the headers.
    """
    last = None
    for attempt in range(retries + 1):
        try:
            request = urllib.request.Request(url, headers=headers, method="GET")
            with urllib.request.urlopen(request, timeout=timeout) as response:
                status = response.getcode()
                if status is not None and not 200 <= status < 300:
                    raise FetchError(f"{url} answered {status}")
                return response.read()
        except (urllib.error.URLError, OSError, FetchError) as exc:
            last = exc
            if attempt < retries:
                time.sleep(backoff * (2 ** attempt))
    raise FetchError(f"{url} failed after {retries + 1} attempts: {type(last).__name__}")


def _fetch_batches(url_template: str, headers: dict[str, str], fetch: Fetch
                   ) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bodies = [fetch(url_template.format(i=int(i)), headers).decode("utf-8")
                      for i in batch["id"]]
            yield pd.DataFrame({"record_number": batch["id"], "body": bodies})
    return run


def fetch_count(count_url: str, headers: dict[str, str], field: str,
                fetch: Fetch = http_fetch) -> int:
    """Ask the service how many records it holds."""
    return int(json.loads(fetch(count_url, headers))[field])


def read_rest_records(spark: SparkSession, count_url: str, record_url_template: str,
                      schema: T.StructType, headers: dict[str, str] | None = None,
                      count_field: str = "number_stores", max_tasks: int = 64,
                      fetch: Fetch = http_fetch) -> DataFrame:
    """Fetch the record count, then every record ``0 .. n-1``.

    ``record_url_template`` holds ``{i}`` where the record number goes. The
    result has one row per record number, typed by ``schema``; a count of
    zero gives an empty table with those columns. A record request that keeps
    failing, or an answer that is not JSON, fails the job. The responses are landed once below the shared
    folder, so later steps never repeat the requests.
    """
    headers = dict(headers or {})
    n = fetch_count(count_url, headers, count_field, fetch)
    if n <= 0:
        return spark.createDataFrame([], schema)
    tasks = max(1, min(max_tasks, n))
    ids = spark.range(0, n, numPartitions=tasks)
    bodies = ids.mapInPandas(_fetch_batches(record_url_template, headers, fetch),
                             "record_number long, body string")
    # Fetch once: later steps read the landed bodies instead of asking again.
    bodies = materialize(bodies, "rest-records")
    parsed = bodies.select("record_number", parse_json("body", schema).alias("r"))
    return parsed.select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields])

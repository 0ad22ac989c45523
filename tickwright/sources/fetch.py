"""Fetching market responses per asset on Spark.

The asset list is spread over ``concurrency`` partitions and each task issues the requests
of its assets, so the number of requests in flight is bounded by ``concurrency``.  ``fetch``
is injectable (a function from URL to ``(status, body)``); the default uses the standard
library over HTTP.  Store the returned responses before splitting them, so that a retried
downstream step reads them again instead of fetching.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, types as T

#: What a request adds to its row.
ANSWER_FIELDS = [T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
                 T.StructField("fetched_at", T.TimestampType())]


def http_fetch(url: str, timeout: float = 30.0) -> tuple[int | None, str | None]:
    """GET ``url``; returns the status and the UTF-8 body, each None when there is none."""
    import urllib.error
    import urllib.request
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as error:
        body = error.read().decode("utf-8", errors="replace") if error.fp else None
        return error.code, body or None
    except OSError:
        return None, None


def fetch_market_responses(assets: DataFrame, url_template: str,
                           fetch: Callable[[str], tuple[int | None, str | None]] | None = None,
                           concurrency: int = 4, asset_col: str = "asset_id") -> DataFrame:
    """One ``(asset, status, body, fetched_at)`` row per asset, fetched on the executors.

    The status is null when no response arrived.

    ``url_template`` holds ``{asset}``, for example ``https://host/v2/assets/{asset}/markets``.
    Columns of ``assets`` other than ``asset_col`` are passed on.
    """
    get = fetch or http_fetch

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            answers = []
            for asset in requests["asset"]:
                status, body = get(url_template.format(asset=asset))
                answers.append((status, body, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
            columns = pd.DataFrame(answers, columns=["status", "body", "fetched_at"]).astype({"status": "Int32"})
            yield pd.concat([requests.reset_index(drop=True), columns], axis=1)

    requests = assets.withColumnRenamed(asset_col, "asset")
    requests = requests.select("asset", *[c for c in requests.columns if c != "asset"])
    schema = T.StructType([*requests.schema.fields, *ANSWER_FIELDS])
    return requests.repartition(concurrency).mapInPandas(run, schema)

"""The daily request of the markets of all tracked assets."""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tickwright.functions.time import snapshot_key
from tickwright.operators.markets import flatten_market_responses, parse_responses, \
    split_responses
from tickwright.operators.prices import tracked_assets
from tickwright.schemas import MARKET_FIELDS
from tickwright.session import run_folder, use_utc
from tickwright.sinks.tables import read_written, write_snapshot_csv
from tickwright.sources import tables
from tickwright.sources.fetch import fetch_market_responses

log = logging.getLogger(__name__)

ANSWER_DDL = "day date, asset string, status int, body string, fetched_at timestamp"

#: Takes requests (``day`` and ``asset``) and returns one row per request with ``status``, ``body`` and
#: ``fetched_at``, all null where no answer came.
Fetch = Callable[[DataFrame], DataFrame]


def over_http(url_template: str, concurrency: int = 4, get=None) -> Fetch:
    """Requests over HTTP from the executors, at most ``concurrency`` at a time."""
    return lambda requests: fetch_market_responses(requests, url_template, get, concurrency, "asset")


def from_stored(responses: DataFrame) -> Fetch:
    """Stored responses in place of the market service: the first one of the day to each request.

    Of responses at the same time the lowest status counts, then the smallest body, null first.
    """
    def answer(requests: DataFrame) -> DataFrame:
        place = F.struct("fetched_at", "status", F.col("body").isNotNull().alias("sent"), "body")
        first = responses.groupBy(F.to_date("fetched_at").alias("day"), "asset").agg(F.min(place).alias("first"))
        return requests.join(first, ["day", "asset"], "left").select(
            "day", "asset", "first.status", "first.body", "first.fetched_at")

    return answer


def fetch_once(requests: DataFrame, fetch: Fetch, store: str) -> DataFrame:
    """The answers to ``requests`` from ``store``, after fetching those it does not hold yet.

    Raw answers are written before anything is made of them, so a retry of later steps, or of the
    whole job, sends no request again.  A request without an answer was made too, and is kept.
    """
    spark = requests.sparkSession
    held = read_written(spark, store, ANSWER_DDL)
    new = requests.join(held.select("day", "asset"), ["day", "asset"], "left_anti")
    if not new.isEmpty():
        fetch(new).select("asset", "status", "body", "fetched_at", "day").write.mode("append") \
            .partitionBy("day").parquet(store)
    return read_written(spark, store, ANSWER_DDL).join(requests.select("day", "asset"), ["day", "asset"], "left_semi")


def tracked_market_fetch(spark: SparkSession, root: str, days: list | None = None, fetch: Fetch | None = None,
                         output: str | None = None) -> DataFrame:
    """Request the markets of every tracked asset once a day and write the next day's CSV snapshots.

    ``fetch`` answers the requests (default: the stored responses stand in for the service) and
    ``days`` are the collection days (default: those with stored responses).  ``output`` holds the raw
    answers and the snapshots; with the same folder a second run requests nothing again and writes
    the same snapshots.  Failures are logged by day and status, missing answers on their own.
    """
    use_utc(spark)
    output = output or run_folder(spark, "tracked_market_fetch")
    if days is None:
        stored = tables.market_responses(spark, root)
        days = [r.day for r in stored.select(F.to_date("fetched_at").alias("day")).distinct().collect()]
    dates = F.array(*(F.to_date(F.lit(str(day))) for day in days)).cast("array<date>")
    requests = tracked_assets(tables.coin_assets(spark, root)).select(
        F.explode(dates).alias("day"), F.col("asset_id").alias("asset")).distinct()
    answers = fetch_once(requests, fetch or from_stored(tables.market_responses(spark, root)),
                         os.path.join(output, "answers"))
    kept, failed = split_responses(parse_responses(answers))
    for day, status, failures in failed.groupBy("day", "status").count().orderBy("day", "status").collect():
        log.warning("markets of %s: %d requests failed with %s", day, failures,
                    "no answer" if status is None else f"status {status}")
    rows = flatten_market_responses(kept).withColumn("file_key", snapshot_key(F.col("day"), 1)).persist()
    # One folder per collection day; a daily run has one.
    for (key,) in rows.select("file_key").distinct().collect():
        day = rows.where(F.col("file_key") == key)
        write_snapshot_csv(day.repartition("asset").sortWithinPartitions("asset", "pos").select(*MARKET_FIELDS),
                           os.path.join(output, "snapshots"), key)
    rows.unpersist()
    return rows.select("file_key", *MARKET_FIELDS)

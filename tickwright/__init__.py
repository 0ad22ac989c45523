"""tickwright: crypto market-feed analytics on Spark.

The package turns three raw feeds into typed tables and dashboard results:

* the trade topic (one JSON trade per message, event time in epoch ms),
* the price topic (one JSON object of asset id -> USD price text per message),
* the daily market collection (HTTP responses, stored as one CSV snapshot per day).

Everything is a DataFrame -> DataFrame function built from Spark SQL expressions, so the
same transform serves a batch read of stored messages and a Structured Streaming read of
the live topic.  ``tickwright.plans`` holds ready-made jobs that take a SparkSession and
the folder holding the tables; ``tickwright.streaming`` holds the streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]

"""Ready-made jobs: each takes a SparkSession and the folder holding the tables.

Every job reads the raw tables (``trade_messages``, ``price_messages``,
``market_responses``, ``market_csv_lines``, ``coin_assets``) and does all of its work on
Spark, so its cost grows with the tables.  Parameters have the defaults the dashboard uses.
"""

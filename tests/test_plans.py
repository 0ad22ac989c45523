"""Physical plans: native expressions, one parse per payload, pruned scans."""

from compare import data_dir
from tickwright.plans import prices, trades


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_trade_jobs_run_no_python_per_row(spark):
    root = data_dir("sf0.001")
    for job in (trades.trade_volume, trades.recent_trades, trades.trade_ohlcv,
                prices.price_movement, prices.latest_prices):
        plan = _plan(job(spark, root))
        assert "BatchEvalPython" not in plan and "ExistingRDD" not in plan


def test_payload_parsed_once_per_row(spark):
    root = data_dir("sf0.001")
    plan = _plan(trades.trade_volume(spark, root))
    assert plan.count("from_json(") == 1


def test_recent_trades_limit_before_shuffle(spark):
    root = data_dir("sf0.001")
    plan = _plan(trades.recent_trades(spark, root))
    assert "WindowGroupLimit" in plan


def test_valid_trade_scan_skips_unused_columns(spark):
    plan = _plan(trades.trade_volume(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<partition:int,offset:bigint,value:binary>" in plan


def test_payload_schema_is_not_pruned_to_the_fields_read(spark):
    # Validity depends on every known field's type, so the parse must keep all of them
    # even when a job reads only the asset.
    plan = _plan(trades.asset_list(spark, data_dir("sf0.001")))
    for field in ("exchange", "quote", "direction", "price", "volume", "priceUsd",
                  "price_usd", "timestamp"):
        assert f"StructField({field}," in plan

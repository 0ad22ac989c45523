"""Readers for the stored feeds, the asset listing, snapshots and the live topics."""

from tickwright.sources.tables import read_table, trade_messages, price_messages, \
    market_responses, market_csv_lines, coin_assets
from tickwright.sources.snapshots import read_market_snapshot, snapshot_day_of_file

__all__ = ["read_table", "trade_messages", "price_messages", "market_responses",
           "market_csv_lines", "coin_assets",
           "read_market_snapshot", "snapshot_day_of_file"]

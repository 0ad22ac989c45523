"""Table writers."""

from tickwright.sinks.replaceable import ReplaceableTable
from tickwright.sinks.tables import TableSink, append_table, write_snapshot_csv, \
    publish_messages, table_exists, write_table

__all__ = ["ReplaceableTable", "TableSink", "append_table", "write_snapshot_csv",
           "publish_messages", "table_exists", "write_table"]

"""Sources: landed telemetry tables, validated loads and server log files."""

from fleetscope.sources.schemas import REQUIRED, SCHEMAS
from fleetscope.sources.tables import Fleet, read_table, table_path

__all__ = ["Fleet", "read_table", "table_path", "SCHEMAS", "REQUIRED"]

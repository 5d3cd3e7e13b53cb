"""Where report tables come from: Parquet folders, catalog tables or file streams."""

from callpulse.sources.reports import ReportTables, read_family

__all__ = ["ReportTables", "read_family"]

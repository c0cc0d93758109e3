"""Scans and sinks: input tables, the socket message log, candle history pages."""

from tickwright.sources.tables import Tables, nan_to_null, read_table

__all__ = ["Tables", "nan_to_null", "read_table"]

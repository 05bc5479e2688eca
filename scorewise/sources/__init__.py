"""Data sources and sinks: account tables, the workbook export, stage tables and manifests."""

"""Readers for landed files, relational databases and HTTP APIs."""

from quarry.sources.files import scan_csv, scan_json_records, scan_table, write_csv

__all__ = ["scan_csv", "scan_json_records", "scan_table", "write_csv"]

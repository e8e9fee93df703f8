"""Readers for Parquet datasets and folders of input JSON files and XLSX workbooks."""

from decant.sources.readers import read_json, read_xlsx

__all__ = ["read_json", "read_xlsx"]

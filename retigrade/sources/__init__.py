"""Readers and writers: named tables, label CSV files, file listings, images, reports."""

from retigrade.sources.tables import TABLE_NAMES, read_table

__all__ = ["TABLE_NAMES", "read_table"]

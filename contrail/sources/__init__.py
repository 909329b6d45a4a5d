"""Readers and writers."""

from contrail.sources.tables import read_table
from contrail.sources.csv import csv_string_scan, csv_positional_scan, csv_inferred_scan
from contrail.sources.repair import repair_flight_files, FLIGHT_COLUMNS
from contrail.sources.json import read_json_records

__all__ = [
    "read_table",
    "csv_string_scan",
    "csv_positional_scan",
    "csv_inferred_scan",
    "repair_flight_files",
    "FLIGHT_COLUMNS",
    "read_json_records",
]

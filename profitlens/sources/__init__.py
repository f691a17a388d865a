"""Sources and sinks: Parquet tables, CSV exports and scored-table writers."""

from profitlens.sources.csv import read_bank_csv, read_ledger_csv, read_sector_map_csv, write_bank_csv
from profitlens.sources.sinks import read_table_back, write_single_csv, write_sorted_table
from profitlens.sources.tables import Tables, read_table, typed

__all__ = [
    "Tables",
    "read_bank_csv",
    "read_ledger_csv",
    "read_sector_map_csv",
    "read_table",
    "read_table_back",
    "typed",
    "write_bank_csv",
    "write_single_csv",
    "write_sorted_table",
]

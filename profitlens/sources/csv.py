"""Readers for the spreadsheet-style CSV layouts that finance teams export.

* Ledger: no header, five columns ``ticker, year, quarter, keycode, value``;
  one value per line, so a repeated line is an error.
* Sector map: header ``Ticker, Sector``.
* Bank panels: header ``TICKER, Type, Date_Quarter`` (or ``Year``), ``TOI, Net
  Interest Income, Fees Income, OPEX, Provision expense, PBT, Loan, NIM``.

Each reader returns the same column names and types as the Parquet tables,
so every operator accepts either source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_CSV_SCHEMA = "ticker string, year int, quarter int, keycode string, value double"

# Header names of the bank CSV layout, mapped to our column names.
BANK_CSV_COLUMNS = {
    "TICKER": "ticker",
    "Type": "bank_type",
    "TOI": "toi",
    "Net Interest Income": "nii",
    "Fees Income": "fees",
    "OPEX": "opex",
    "Provision expense": "provision",
    "PBT": "pbt",
    "Loan": "loan",
    "NIM": "nim",
}


def read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless five-column ledger; one row per line.

    A repeated line (same ticker, year, quarter and line code, whatever its
    values) is a ValueError. The whole file is checked before anything is
    returned, so no later filter can hide one.
    """
    raw = spark.read.schema(LEDGER_CSV_SCHEMA).option("header", False).csv(path)
    key = ["ticker", "year", "quarter", "keycode"]
    repeated = raw.groupBy(*key).count().where("count > 1").limit(5).collect()
    if repeated:
        lines = ", ".join("/".join("" if row[k] is None else str(row[k]) for k in key) for row in repeated)
        raise ValueError(f"repeated ledger line: {lines}")
    return raw


def read_sector_map_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ticker-to-sector table with a ``Ticker, Sector`` header."""
    raw = spark.read.option("header", True).schema("Ticker string, Sector string").csv(path)
    return raw.select(F.col("Ticker").alias("ticker"), F.col("Sector").alias("sector"))


def read_bank_csv(spark: SparkSession, path: str, yearly: bool = False) -> DataFrame:
    """Bank panel CSV in the export layout, renamed and typed like ``bank_quarterly``/``bank_yearly``."""
    period_header, period_name, period_type = ("Year", "year", "int") if yearly else ("Date_Quarter", "date_quarter", "string")
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    cols = [F.col("`TICKER`").cast("string").alias("ticker"), F.col("`Type`").cast("string").alias("bank_type")]
    cols.append(F.col(f"`{period_header}`").cast(period_type).alias(period_name))
    for header, name in BANK_CSV_COLUMNS.items():
        if name in ("ticker", "bank_type"):
            continue
        cols.append(F.col(f"`{header}`").try_cast("double").alias(name))
    return raw.select(*cols)


def write_bank_csv(df: DataFrame, path: str, yearly: bool = False) -> None:
    """Write a bank panel in the CSV export layout (inverse of :func:`read_bank_csv`)."""
    period_header, period_name = ("Year", "year") if yearly else ("Date_Quarter", "date_quarter")
    cols = [F.col("ticker").alias("TICKER"), F.col("bank_type").alias("Type"), F.col(period_name).alias(period_header)]
    cols += [F.col(name).alias(header) for header, name in BANK_CSV_COLUMNS.items() if name not in ("ticker", "bank_type")]
    df.select(*cols).write.mode("overwrite").option("header", True).csv(path)

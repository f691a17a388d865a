"""Readers for the workload's Parquet tables, with declared column types.

Every reader selects and casts columns by name, so a projection reaches the
Parquet scan (only the needed columns are read) and downstream code sees the
same types whatever the writer used (for example ``timestamp_ntz`` or
``timestamp``). NaN in money columns is kept here and turned into NULL by the
operators that validate each feed.
"""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column name -> Spark SQL type, in output order, for each input table.
LEDGER_POSTINGS_COLUMNS = {
    "posting_id": "bigint",
    "ticker": "string",
    "year": "int",
    "quarter": "int",
    "keycode": "string",
    "value": "double",
    "posted_at": "timestamp",
    "source": "string",
    "note": "string",
    "filing_ref": "string",
}
SECTOR_MAP_COLUMNS = {
    "ticker": "string",
    "sector": "string",
    "company_name": "string",
    "updated_at": "timestamp",
}
LINE_CODES_COLUMNS = {
    "keycode": "string",
    "line": "string",
    "statement": "string",
    "description": "string",
}
BANK_MEASURES = ("toi", "nii", "fees", "opex", "provision", "pbt", "loan", "nim")
BANK_QUARTERLY_COLUMNS = {
    "ticker": "string",
    "bank_type": "string",
    "date_quarter": "string",
    **{m: "double" for m in BANK_MEASURES},
}
BANK_YEARLY_COLUMNS = {
    "ticker": "string",
    "bank_type": "string",
    "year": "int",
    **{m: "double" for m in BANK_MEASURES},
}

TABLE_COLUMNS = {
    "ledger_postings": LEDGER_POSTINGS_COLUMNS,
    "sector_map": SECTOR_MAP_COLUMNS,
    "line_codes": LINE_CODES_COLUMNS,
    "bank_quarterly": BANK_QUARTERLY_COLUMNS,
    "bank_yearly": BANK_YEARLY_COLUMNS,
}


def typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select ``columns`` by name and cast each to its declared type."""
    return df.select(*[F.col(name).cast(kind).alias(name) for name, kind in columns.items()])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Zulu", "UCT", "Etc/UCT"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the workload tables stored as ``<root>/<name>.parquet``.

    Timestamps without a zone (``posted_at``, ``updated_at``) become Spark
    timestamps through the session time zone. Sessions should run in UTC (as
    :func:`profitlens.session.build_session` sets): in a zone with daylight
    saving, wall-clock times inside the spring-forward gap would move by an hour.
    """
    columns = TABLE_COLUMNS[name]
    if "timestamp" in columns.values():
        zone = spark.conf.get("spark.sql.session.timeZone", "UTC")
        if zone not in UTC_NAMES:
            warnings.warn(
                f"session time zone is {zone}; {name} timestamps are read as local times in that zone "
                "(run the session in UTC to keep posting times exact)",
                stacklevel=2,
            )
    return typed(spark.read.parquet(table_path(root, name)), columns)


class Tables:
    """The five inputs of the workload, each read on first use from one folder.

    Reading a Parquet table touches its footer on the driver, so tables a
    query does not use are never opened. Frames passed to the constructor
    (or to :meth:`replace`) take the place of the files.
    """

    def __init__(self, spark: SparkSession | None = None, root: str | None = None, **frames: DataFrame):
        unknown = set(frames) - set(TABLE_COLUMNS)
        if unknown:
            raise TypeError(f"unknown tables {sorted(unknown)}")
        self._spark = spark
        self._root = root
        self._frames: dict[str, DataFrame] = dict(frames)

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root)

    def _get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._spark is None or self._root is None:
                raise ValueError(f"table {name} was not given and there is no folder to read it from")
            self._frames[name] = read_table(self._spark, self._root, name)
        return self._frames[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy where the given frames replace tables (the others are still read lazily)."""
        merged = {k: v for k, v in self._frames.items() if k not in frames}
        merged.update(frames)
        return Tables(self._spark, self._root, **merged)

    @property
    def ledger_postings(self) -> DataFrame:
        return self._get("ledger_postings")

    @property
    def sector_map(self) -> DataFrame:
        return self._get("sector_map")

    @property
    def line_codes(self) -> DataFrame:
        return self._get("line_codes")

    @property
    def bank_quarterly(self) -> DataFrame:
        return self._get("bank_quarterly")

    @property
    def bank_yearly(self) -> DataFrame:
        return self._get("bank_yearly")

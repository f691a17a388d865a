"""Fiscal period expressions: ``YYYYQn`` labels and a dense quarter index."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from profitlens.functions.numeric import col_

# A well-formed quarter label: four digits, the letter Q, a quarter 1 to 4, nothing else.
QUARTER_LABEL_PATTERN = r"^[0-9]{4}Q[1-4]$"


def period_idx(year: Column | str = "year", quarter: Column | str = "quarter") -> Column:
    """Dense quarter number ``year*4 + quarter - 1``; consecutive quarters differ by one."""
    return (col_(year) * F.lit(4) + col_(quarter) - F.lit(1)).cast("int")


def period_label(year: Column | str = "year", quarter: Column | str = "quarter") -> Column:
    """``YYYYQn`` label of a fiscal quarter."""
    return F.concat(col_(year).cast("string"), F.lit("Q"), col_(quarter).cast("string"))


def is_quarter_label(label: Column | str) -> Column:
    """True only for exactly ``YYYYQn`` with n in 1..4.

    The length test guards against Java's ``$`` also matching before a trailing
    newline.
    """
    c = col_(label)
    return F.coalesce(c.rlike(QUARTER_LABEL_PATTERN) & (F.length(c) == 6), F.lit(False))


def label_year(label: Column | str) -> Column:
    return F.substring(col_(label), 1, 4).cast("int")


def label_quarter(label: Column | str) -> Column:
    return F.substring(col_(label), 6, 1).cast("int")


def quarter_end_date(year: Column | str = "year", quarter: Column | str = "quarter") -> Column:
    """Last calendar day of a fiscal quarter (quarters follow the calendar year)."""
    first_of_next = F.make_date(col_(year), col_(quarter) * F.lit(3), F.lit(1))
    return F.last_day(first_of_next)

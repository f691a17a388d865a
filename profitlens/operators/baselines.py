"""Baselines: what each period is compared with.

Row-based comparisons count the entity's own rows in period order, so a
missing quarter makes the baseline reach further back:

* ``QoQ`` and ``PY`` (previous year of a yearly panel): the previous row;
* ``YoY``: the fourth row back;
* ``T12M``: the mean of the four preceding rows, NULL unless all four exist.

Calendar-aligned comparisons instead pair a quarter with exactly the previous
calendar quarter (``QoQ``) or the same quarter a year before (``YoY``); a gap
gives no baseline.

All of them are computed by **one** window operator per panel: one sort of
each ticker's rows, with every lag and range frame evaluated in that pass.
The comparisons are then turned into rows (``inline`` of an array of
structs), so one scoring kernel serves all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Comparison name -> how many rows back; "T12M" averages rows 1..4 back.
ROW_COMPARISONS = {"T12M": (1, 2, 3, 4), "QoQ": (1,), "YoY": (4,), "PY": (1,)}
# Calendar comparison name -> exact number of quarters back.
CALENDAR_OFFSETS = {"QoQ": 1, "YoY": 4}
# Calendar-aligned comparison name -> quarters back, for scoring ("T12M" averages the four previous quarters).
CALENDAR_COMPARISONS = {"T12M": (1, 2, 3, 4), "QoQ": (1,), "YoY": (4,), "PY": (1,)}

QUARTERLY_COMPARISONS = ("T12M", "QoQ", "YoY")


def _check_comparisons(names, allowed) -> None:
    unknown = [c for c in names if c not in allowed]
    if unknown:
        raise ValueError(f"unknown comparison {unknown}; expected one of {sorted(allowed)}")


def row_baselines(
    df: DataFrame,
    measures: list[str],
    comparisons=QUARTERLY_COMPARISONS,
    entity: str = "ticker",
    order: str = "period_idx",
) -> DataFrame:
    """One row per input row and comparison, with ``comparison`` and ``base_<m>`` columns."""
    _check_comparisons(comparisons, ROW_COMPARISONS)
    w = Window.partitionBy(entity).orderBy(order)
    offsets = sorted({k for c in comparisons for k in ROW_COMPARISONS[c]})
    lags = {(m, k): F.lag(m, k).over(w) for m in measures for k in offsets}
    lagged = df.select("*", *[expr.alias(f"_lag{k}_{m}") for (m, k), expr in lags.items()])

    def baseline(comparison: str, m: str) -> Column:
        ks = ROW_COMPARISONS[comparison]
        if len(ks) == 1:
            return F.col(f"_lag{ks[0]}_{m}")
        # Oldest first, then divided by the count: NULL if any of the rows is NULL.
        total = F.col(f"_lag{ks[-1]}_{m}")
        for k in reversed(ks[:-1]):
            total = total + F.col(f"_lag{k}_{m}")
        return total / F.lit(float(len(ks)))

    per_comparison = F.array(
        *[
            F.struct(F.lit(c).alias("comparison"), *[baseline(c, m).alias(f"base_{m}") for m in measures])
            for c in comparisons
        ]
    )
    lag_cols = [f"_lag{k}_{m}" for (m, k) in lags]
    return lagged.select("*", F.inline(per_comparison)).drop(*lag_cols)


def with_changes(df: DataFrame, measures: list[str]) -> DataFrame:
    """``chg_<m> = m - base_<m>`` for each measure (NULL if either is NULL)."""
    return df.withColumns({f"chg_{m}": F.col(m) - F.col(f"base_{m}") for m in measures})


def calendar_baselines(
    df: DataFrame,
    measures: list[str],
    comparisons=("QoQ", "YoY"),
    entity: str = "ticker",
    order: str = "period_idx",
) -> DataFrame:
    """One row per input row and calendar comparison.

    Adds ``comparison``, ``has_baseline`` (the paired quarter exists) and
    ``base_<m>``. A range frame of exactly ``-k`` on the dense quarter index
    finds the paired row without a self-join.
    """
    _check_comparisons(comparisons, CALENDAR_OFFSETS)
    w = Window.partitionBy(entity).orderBy(order)
    cols = {}
    for c in comparisons:
        k = CALENDAR_OFFSETS[c]
        frame = w.rangeBetween(-k, -k)
        cols[f"_has_{c}"] = F.count(F.lit(1)).over(frame) > 0
        for m in measures:
            cols[f"_base_{c}_{m}"] = F.max(m).over(frame)
    framed = df.select("*", *[expr.alias(name) for name, expr in cols.items()])
    per_comparison = F.array(
        *[
            F.struct(
                F.lit(c).alias("comparison"),
                F.col(f"_has_{c}").alias("has_baseline"),
                *[F.col(f"_base_{c}_{m}").alias(f"base_{m}") for m in measures],
            )
            for c in comparisons
        ]
    )
    return framed.select("*", F.inline(per_comparison)).drop(*cols.keys())


def calendar_scoring_baselines(
    df: DataFrame,
    measures: list[str],
    comparisons=QUARTERLY_COMPARISONS,
    entity: str = "ticker",
    order: str = "period_idx",
) -> DataFrame:
    """Like :func:`row_baselines`, but counting calendar quarters instead of rows.

    ``QoQ`` is exactly the previous quarter, ``YoY`` exactly four quarters back
    and ``T12M`` the mean of the four previous calendar quarters, NULL unless
    all four exist with a value; on a yearly panel ordered by year, ``PY`` is
    exactly the previous year. A gap in an entity's history gives NULL
    baselines instead of reaching further back. Same single window as the
    row-based version: range frames on the dense quarter index.
    """
    _check_comparisons(comparisons, CALENDAR_COMPARISONS)
    w = Window.partitionBy(entity).orderBy(order)
    offsets = sorted({k for c in comparisons for k in CALENDAR_COMPARISONS[c]})
    exact = {(m, k): F.max(m).over(w.rangeBetween(-k, -k)) for m in measures for k in offsets}
    framed = df.select("*", *[expr.alias(f"_cal{k}_{m}") for (m, k), expr in exact.items()])

    def baseline(comparison: str, m: str) -> Column:
        ks = CALENDAR_COMPARISONS[comparison]
        if len(ks) == 1:
            return F.col(f"_cal{ks[0]}_{m}")
        total = F.col(f"_cal{ks[-1]}_{m}")
        for k in reversed(ks[:-1]):
            total = total + F.col(f"_cal{k}_{m}")
        return total / F.lit(float(len(ks)))

    per_comparison = F.array(
        *[
            F.struct(F.lit(c).alias("comparison"), *[baseline(c, m).alias(f"base_{m}") for m in measures])
            for c in comparisons
        ]
    )
    cal_cols = [f"_cal{k}_{m}" for (m, k) in exact]
    return framed.select("*", F.inline(per_comparison)).drop(*cal_cols)

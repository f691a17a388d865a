"""Aggregations behind the screens and the batch report.

Every operator takes a scored table (corporate or bank) and returns a small
DataFrame. Grouped means use partial aggregation before their shuffle, so a
hot group (one sector with a third of all companies) costs one partial row per
task. "Latest period" filters join against a one-row aggregate, which is
broadcast: its size is one row by construction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions import mean_of_tenths, round1, safe_div, share_r1, tenths

# Main corporate components and their driver labels, in tie-break order.
CORPORATE_DRIVERS = (
    ("gross_margin", "gross_margin_impact"),
    ("sga", "sga_impact"),
    ("interest", "interest_impact"),
    ("non_recurring", "non_recurring_impact"),
)

# The seven bank scores summarised by the latest-period reports.
BANK_SUMMARY_SCORES = (
    "top_line_score", "nii_score", "fee_score", "cost_score", "opex_score", "provision_score", "non_recurring_score",
)


def is_one_decimal(column: str) -> bool:
    """Scores and impacts are published rounded to one decimal."""
    return column.endswith("_score") or column.endswith("_impact")


def rounded_means(columns) -> list[Column]:
    """Means skipping NULLs, rounded half-even to one decimal (NULL over no values).

    Columns already on the one-decimal grid (scores, impacts) are averaged
    exactly (see :func:`mean_of_tenths`); others are averaged as doubles.
    """
    return [(mean_of_tenths(c) if is_one_decimal(c) else round1(F.avg(c))).alias(c) for c in columns]


def at_latest(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows at the largest value of ``order`` (compared as a tuple) across the whole frame."""
    key = F.struct(*[F.col(c) for c in order])
    latest = df.agg(F.max(key).alias("_latest"))
    # A global aggregate is exactly one row: broadcasting it is bounded.
    joined = df.join(F.broadcast(latest), key == F.col("_latest"))
    return joined.drop("_latest")


def filter_equals(df: DataFrame, **values) -> DataFrame:
    """Keep rows whose columns equal the given values; ``None`` and ``"All"`` mean no filter."""
    for column, value in values.items():
        if value is None or value == "All":
            continue
        if isinstance(value, (list, tuple, set)):
            if len(value) == 0:
                continue
            df = df.where(F.col(column).isin(*list(value)))
        else:
            df = df.where(F.col(column) == F.lit(value))
    return df


# ---------------------------------------------------------------------------
# Corporate reports


def sector_summary(rows: DataFrame, columns) -> DataFrame:
    """Per non-NULL sector: rounded means of ``columns`` and a company count."""
    return (
        rows.where(F.col("sector").isNotNull())
        .groupBy("sector")
        .agg(*rounded_means(columns), F.count(F.lit(1)).alias("company_count"))
    )


def latest_values(rows: DataFrame, columns, entity: str = "ticker", order: str = "period_idx") -> DataFrame:
    """Per entity, each column's value at the latest period where that column is not NULL.

    ``max_by`` ignores rows whose ordering value is NULL, so masking the order
    with the column's own nullness picks the latest known value column by
    column (values of one row may come from different periods).
    """
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in columns]
    # An entity's sector is the same on all its rows: grouping by it too keeps a hash aggregate.
    return rows.groupBy(entity, "sector").agg(*aggs)


def growth_breadth(rows: DataFrame, growth: str = "pbt_growth_pct") -> DataFrame:
    """Companies with growth above zero against all others (zero counts as non-positive)."""
    totals = rows.agg(
        F.count_if(F.col(growth) > F.lit(0.0)).alias("positive"),
        F.count(F.lit(1)).alias("all_rows"),
    )
    buckets = F.array(
        F.struct(F.lit("positive").alias("bucket"), F.col("positive").alias("companies")),
        F.struct(F.lit("non_positive").alias("bucket"), (F.col("all_rows") - F.col("positive")).alias("companies")),
    )
    return totals.select(F.inline(buckets), "all_rows").select(
        "bucket",
        F.col("companies").cast("bigint").alias("companies"),
        (safe_div(F.col("companies").cast("double"), F.col("all_rows").cast("double")) * F.lit(100.0)).alias("share"),
    )


def primary_driver_columns(drivers=CORPORATE_DRIVERS) -> tuple[Column, Column]:
    """``(driver, impact)``: the component with the largest absolute impact, ties in listed order.

    NULL impacts are skipped; both are NULL when every impact is NULL. One
    ``aggregate`` over the array of impacts keeps the first strictly larger
    value, so each impact is referenced once in the plan.
    """
    impacts = F.array(*[F.col(c).cast("double") for _, c in drivers])
    start = F.struct(F.lit(0).alias("i"), F.lit(-1).alias("k"), F.lit(None).cast("double").alias("v"))

    def step(acc: Column, x: Column) -> Column:
        better = x.isNotNull() & (acc["v"].isNull() | (F.abs(x) > F.abs(acc["v"])))
        return F.struct(
            (acc["i"] + 1).alias("i"),
            F.when(better, acc["i"]).otherwise(acc["k"]).alias("k"),
            F.when(better, x).otherwise(acc["v"]).alias("v"),
        )

    best = F.aggregate(impacts, start, step)
    labels = F.array(*[F.lit(name) for name, _ in drivers])
    return F.when(best["k"] >= 0, F.element_at(labels, best["k"] + 1)), best["v"]


def primary_driver(rows: DataFrame, growth: str = "pbt_growth_pct") -> DataFrame:
    """Main driver of every growing row; rows without any impact are left out."""
    label, value = primary_driver_columns()
    growing = rows.where(F.col(growth) > F.lit(0.0))
    best = growing.withColumn("_best", F.struct(label.alias("driver"), value.alias("impact")))
    return best.select("*", "_best.driver", "_best.impact").drop("_best").where(F.col("driver").isNotNull())


def share_of_total(df: DataFrame, count_col: str, partition: list[str], name: str = "share") -> DataFrame:
    """``count / sum(count over partition) * 100``; used on small per-group result rows."""
    w = Window.partitionBy(*partition)
    total = F.sum(count_col).over(w)
    return df.withColumn(name, safe_div(F.col(count_col).cast("double"), total.cast("double")) * F.lit(100.0))


def primary_driver_mix(drivers: DataFrame) -> DataFrame:
    """Count of growing companies per driver and its rounded share."""
    counted = drivers.groupBy("driver").agg(F.count(F.lit(1)).alias("companies"))
    # At most four driver rows: the window without partitions is bounded.
    total = F.sum("companies").over(Window.partitionBy())
    return counted.withColumn("share", share_r1(F.col("companies"), total))


def driver_persistence(drivers: DataFrame) -> DataFrame:
    """Per company, how many growing quarters each component drove, and its share of them."""
    counted = drivers.groupBy("ticker", "driver").agg(F.count(F.lit(1)).alias("quarters"))
    # At most four rows per ticker.
    return share_of_total(counted, "quarters", ["ticker"])


def growth_bin(growth: str = "pbt_growth_pct", lo: float = -100.0, hi: float = 100.0, bins: int = 40) -> Column:
    """Number (from 1) of the equal bin over ``[lo, hi]`` that holds the clipped growth; ``hi`` is in the last bin."""
    g = F.col(growth)
    clipped = F.when(g > F.lit(hi), F.lit(hi)).when(g < F.lit(lo), F.lit(lo)).otherwise(g)
    return F.least(F.floor((clipped - F.lit(lo)) / F.lit((hi - lo) / bins)) + F.lit(1), F.lit(bins)).cast("int")


def growth_histogram(rows: DataFrame, growth: str = "pbt_growth_pct", lo: float = -100.0, hi: float = 100.0, bins: int = 40) -> DataFrame:
    """Counts in equal bins over ``[lo, hi]`` after clipping; ``hi`` itself falls in the last bin."""
    width = (hi - lo) / bins
    counted = rows.where(F.col(growth).isNotNull()).groupBy(growth_bin(growth, lo, hi, bins).alias("bin")).agg(F.count(F.lit(1)).alias("companies"))
    return counted.select(
        "bin",
        (F.lit(lo) + F.lit(width) * (F.col("bin") - 1)).alias("lower"),
        (F.lit(lo) + F.lit(width) * F.col("bin")).alias("upper"),
        "companies",
    )


def growth_quantiles(rows: DataFrame, keys: list[str], growth: str = "pbt_growth_pct", accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate deciles/quartiles of growth per group.

    ``percentile_approx`` is a mergeable sketch: partial sketches are built
    before the shuffle, so large or skewed groups stay cheap. With the default
    accuracy the rank error is at most n/10000.
    """
    qs = F.percentile_approx(F.col(growth), [0.1, 0.25, 0.5, 0.75, 0.9], accuracy)
    agg = rows.where(F.col(growth).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p10", "p25", "p50", "p75", "p90"])])


def small_change_counts(rows: DataFrame, model: str, keys: list[str], has_cap: bool) -> DataFrame:
    """Rows, small-change rows, capped rows and small share per group, on rows with a profit change."""
    with_change = rows.where(F.col("pbt_change").isNotNull())
    capped = F.count_if(F.col("capped")) if has_cap else F.lit(0).cast("bigint")
    agg = with_change.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("small_change")).alias("small"),
        capped.alias("capped"),
    )
    return agg.select(
        F.lit(model).alias("model"),
        *keys,
        "rows",
        "small",
        F.col("capped").cast("bigint").alias("capped"),
        (safe_div(F.col("small").cast("double"), F.col("rows").cast("double")) * F.lit(100.0)).alias("small_share"),
    )


def reconciliation_counts(rows: DataFrame, least_tolerance: float = 0.01, relative_tolerance: float = 1e-9) -> DataFrame:
    """Per comparison: rows with a profit change and rows whose parts fail to rebuild profit.

    The tolerance grows with the amounts of a row: at 1e15 a hundredth is below
    what a double can hold.
    """
    largest = F.greatest(*[F.abs(F.col(c)) for c in ("net_revenue", "pbt", "base_net_revenue", "base_pbt")])
    tolerance = F.greatest(F.lit(least_tolerance), F.lit(relative_tolerance) * largest)
    contributions = F.col("gross_margin_contrib") + F.col("sga_contrib") + F.col("ie_contrib") + F.col("non_recurring_contrib")
    return rows.groupBy("comparison").agg(
        F.count("chg_pbt").alias("rows"),
        F.count_if(F.abs(F.col("pbt_check") - F.col("pbt")) > tolerance).alias("pbt_mismatch"),
        F.count_if(F.abs(contributions - F.col("chg_pbt")) > tolerance).alias("contrib_mismatch"),
        F.count_if(F.abs(F.col("residual")) > tolerance).alias("split_residual"),
    )


def identity_checks(rows: DataFrame, model: str, sub_checks: list[tuple[list[str], str]], has_cap: bool, tolerance: float = 0.1) -> DataFrame:
    """Per comparison: how many scored rows break each documented identity.

    * total score within ``tolerance`` of +100 or -100;
    * sub-scores add up to their parent score, in exact tenths (``sub_checks``: ``([subs], parent)``);
    * total impact equals profit growth.
    """
    scored = rows.where(F.col("total_score").isNotNull())
    total = F.col("total_score")
    total_ok = (F.abs(total - F.lit(100.0)) <= F.lit(tolerance)) | (F.abs(total + F.lit(100.0)) <= F.lit(tolerance))
    sub_off = None
    for subs, parent in sub_checks:
        parts = tenths(subs[0])
        for s in subs[1:]:
            parts = parts + tenths(s)
        off = F.abs(parts - tenths(parent)) > F.lit(round(10 * tolerance))
        sub_off = off if sub_off is None else (sub_off | off)
    capped = F.count_if(F.col("capped")) if has_cap else F.lit(0).cast("bigint")
    agg = scored.groupBy("comparison").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~total_ok).alias("total_off"),
        F.count_if(sub_off).alias("sub_off"),
        F.count_if(F.abs(F.col("total_impact") - F.col("pbt_growth_pct")) > F.lit(tolerance)).alias("impact_off"),
        capped.alias("capped"),
    )
    return agg.select(F.lit(model).alias("model"), "comparison", "rows", "total_off", "sub_off", "impact_off", F.col("capped").cast("bigint").alias("capped"))


# ---------------------------------------------------------------------------
# Bank reports


def mean_row(rows: DataFrame, columns, count_name: str = "banks", rounded: bool = False) -> DataFrame:
    """One row: row count and means of ``columns`` (skipping NULLs)."""
    means = rounded_means(columns) if rounded else [F.avg(c).alias(c) for c in columns]
    return rows.agg(F.count(F.lit(1)).alias(count_name), *means)


def score_correlations(rows: DataFrame, scores=BANK_SUMMARY_SCORES) -> DataFrame:
    """Pearson correlation of every ordered pair of ``scores`` over pairwise-complete rows.

    ``regr_sxy / sqrt(regr_sxx * regr_syy)`` uses only rows where both values
    exist and gives NULL (not an error) for fewer than two rows or a constant
    column. One aggregate computes every unordered pair once, so ``r(a, b)`` and
    ``r(b, a)`` are identical.
    """
    scores = list(scores)
    aggs = []
    for i, a in enumerate(scores):
        for b in scores[i:]:
            r = safe_div(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))
            aggs.append(r.alias(f"{a}|{b}"))
    wide = rows.agg(*aggs)
    pairs = []
    for i, a in enumerate(scores):
        for j, b in enumerate(scores):
            key = f"{a}|{b}" if i <= j else f"{b}|{a}"
            pairs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"`{key}`").alias("r")))
    return wide.select(F.inline(F.array(*pairs)))


# Fixed bin edges for score histograms (used where they fall inside the data range).
SCORE_HISTOGRAM_EDGES = (-500.0, -300.0, -200.0, -150.0, -100.0, -75.0, -50.0, -30.0, -20.0, -10.0, -5.0, 0.0,
                         5.0, 10.0, 20.0, 30.0, 50.0, 75.0, 100.0, 150.0, 200.0, 300.0, 500.0)


def score_histogram(rows: DataFrame, score: str, fixed_edges=SCORE_HISTOGRAM_EDGES) -> DataFrame:
    """Counts in bins whose edges are the data's min and max plus the fixed edges between them.

    Bins are ``[lower, upper)`` with the last one closed; empty bins are kept.
    When min equals max there is one bin ``[min, min]``. No values, no rows.
    The edges array is built from a one-row aggregate (min, max) and the value
    side only joins that one row, so nothing grows beyond the data itself.
    """
    values = rows.where(F.col(score).isNotNull()).select(F.col(score).alias("v"))
    stats = values.agg(F.min("v").alias("v_min"), F.max("v").alias("v_max")).where(F.col("v_min").isNotNull())
    inside = F.filter(F.array(*[F.lit(e) for e in fixed_edges]), lambda e: (e > F.col("v_min")) & (e < F.col("v_max")))
    edges = stats.select(F.array_sort(F.array_distinct(F.concat(F.array("v_min", "v_max"), inside))).alias("edges"))
    n_bins = F.greatest(F.size("edges") - F.lit(1), F.lit(1))
    bins = edges.select(
        F.posexplode(F.slice(F.col("edges"), 1, n_bins)).alias("pos", "lower"),
        "edges",
    ).select(
        (F.col("pos") + 1).cast("int").alias("bin"),
        "lower",
        F.coalesce(F.try_element_at("edges", F.col("pos") + 2), F.col("lower")).alias("upper"),
    )
    # Equi-join on a constant key against the one-row edges frame (a broadcast of one row).
    one = F.lit(1).alias("_one")
    assigned = values.select("v", one).join(F.broadcast(edges.select("edges", one)), "_one").select(
        F.least(F.size(F.filter("edges", lambda e: e <= F.col("v"))), n_bins).cast("int").alias("bin")
    )
    counts = assigned.groupBy("bin").agg(F.count(F.lit(1)).alias("banks"))
    return bins.join(counts, "bin", "left").select("bin", "lower", "upper", F.coalesce("banks", F.lit(0)).cast("bigint").alias("banks"))

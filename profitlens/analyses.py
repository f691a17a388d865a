"""Analyses over the panels and scored tables: whole screens in long form, sectors as one company, and reviews of filings.

Each is a function ``(spark, root, **parameters) -> DataFrame`` over the same
folder and shared scored tables as :mod:`profitlens.queries`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from profitlens import queries as q
from profitlens.functions import nan_to_null, period_label, sum_all
from profitlens.operators import attribution as attr
from profitlens.operators import reports
from profitlens.operators.baselines import row_baselines
from profitlens.operators.ledger import ledger_as_of
from profitlens.operators.panel import corporate_components
from profitlens.operators.rankings import last_n_per_key
from profitlens.plans import corporate as corp
from profitlens.session import output_path
from profitlens.sources.csv import read_ledger_csv
from profitlens.sources.sinks import read_table_back, write_sorted_table

# ---------------------------------------------------------------------------
# Scoring jobs

YEARLY_LINES = ("net_revenue", "cogs", "sga", "ie", "pbt", "npatmi")
YEARLY_TABLE_COLUMNS = {
    "ticker": "string", "year": "int", "comparison": "string", "sector": "string",
    "net_revenue": "double", "pbt": "double", "npatmi": "double", "pbt_change": "double", "small_change": "boolean",
    **{c: "double" for c in corp.SCORE_COLUMNS},
    "pbt_growth_pct": "double", "npatmi_growth_pct": "double",
    **{c: "double" for c in corp.IMPACT_COLUMNS},
}


def corporate_yearly_scores(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Score every company's year against its previous one; write the table sorted by ticker and year.

    A year is the sum of its four quarters. A line that lacks a quarter is null, never scaled up.
    """

    def whole_year(line: str) -> Column:
        return sum_all([F.max(F.when(F.col("quarter") == quarter, F.col(line))) for quarter in (1, 2, 3, 4)]).alias(line)

    years = q.workload(spark, root).panel.groupBy("ticker", "year", "sector").agg(*[whole_year(line) for line in YEARLY_LINES])
    panel = corporate_components(years.withColumn("period_idx", F.col("year")))
    out = out or output_path(spark, "corporate_yearly_scores")
    write_sorted_table(corp.score_panel(panel, ("PY",)).select(*YEARLY_TABLE_COLUMNS), out, partition_by=None, sort_by=["ticker", "year"])
    return read_table_back(spark, out, YEARLY_TABLE_COLUMNS)


def csv_ledger_scoring_job(spark: SparkSession, root: str, path: str, out: str | None = None) -> DataFrame:
    """Score a ledger delivered as headerless CSV (ticker, year, quarter, line code, value); write the scored table.

    A repeated line fails the job before any score is written. Line codes and sectors come from ``root``.
    """
    ledger = read_ledger_csv(spark, path).withColumn("value", nan_to_null("value"))
    known = ledger.where(F.col("ticker").isNotNull() & F.col("quarter").between(1, 4))
    scored = corp.score_panel(corp.panel_from_ledger(known, q.workload(spark, root).tables))
    return corp.write_scored_table(scored, out or output_path(spark, "csv_ledger_scores")).select(*corp.SCORED_TABLE_COLUMNS)


# ---------------------------------------------------------------------------
# Screens in long form


def overview_statistics(spark: SparkSession, root: str, year: int = 2024, quarter: int = 3, comparison: str = "QoQ", tickers=()) -> DataFrame:
    """Growth breadth, main drivers and growth distribution of one quarter, for all companies and per sector."""
    rows = q.overview_rows(q.workload(spark, root).corporate_table, year, quarter, comparison, "All")
    rows = reports.filter_equals(rows, ticker=list(tickers))
    own_sector = F.col("sector").isNotNull() & (F.col("sector") != "All")
    positive, companies = F.count_if(F.col("pbt_growth_pct") > 0).alias("positive"), F.count(F.lit(1)).alias("companies")
    # Without grouping columns there is a row even if no company is left.
    totals = rows.agg(positive, companies).select(F.lit("All").alias("selection"), "positive", "companies").unionByName(
        rows.where(own_sector).groupBy(F.col("sector").alias("selection")).agg(positive, companies)
    )
    breadth = totals.select(
        "selection",
        F.lit("breadth").alias("statistic"),
        F.inline(
            F.array(
                F.struct(F.lit("positive").alias("item"), F.col("positive").alias("companies")),
                F.struct(F.lit("non_positive").alias("item"), (F.col("companies") - F.col("positive")).alias("companies")),
            )
        ),
    )
    selections = F.explode(F.when(own_sector, F.array(F.lit("All"), F.col("sector"))).otherwise(F.array(F.lit("All"))))

    def counted(found: DataFrame, statistic: str, item: Column) -> DataFrame:
        picked = found.select(selections.alias("selection"), F.lit(statistic).alias("statistic"), item.alias("item"))
        return picked.groupBy("selection", "statistic", "item").agg(F.count(F.lit(1)).alias("companies"))

    drivers = counted(reports.primary_driver(rows), "driver", F.col("driver"))
    growth = counted(rows, "growth", reports.growth_bin().cast("string"))
    return reports.share_of_total(breadth.unionByName(drivers).unionByName(growth), "companies", ["selection", "statistic"])


def bank_screen_tables(
    spark: SparkSession, root: str, data_type: str = "Yearly", comparison: str = "T12M", period: str | None = None,
    bank_type: str = "All", search: str = "", tickers=("Sector",),
) -> DataFrame:
    """Every bank screen from yearly or quarterly scores, one row per screen, item, period and metric.

    Period (default: the latest), bank type and ticker search apply to the
    impact and score tables; the other screens show the latest period, and the
    trend the last ten periods of ``tickers``.
    """
    if data_type not in ("Yearly", "Quarterly"):
        raise ValueError("data_type must be 'Yearly' or 'Quarterly'")
    w = q.workload(spark, root)
    if data_type == "Yearly":
        rows = w.bank_yearly_table.withColumn("period", F.col("year").cast("string"))
    else:
        rows = w.bank_quarterly_table.where(F.col("comparison") == comparison).withColumn("period", F.col("date_quarter"))
    rows = rows.where(F.col("top_line_score").isNotNull())
    # Labels of periods sort by time.
    latest = rows.agg(F.max("period").alias("any"), F.max(F.when(F.col("total_score").isNotNull(), F.col("period"))).alias("total")).first()

    def long(table: DataFrame, screen: str, item: str, shown: Column) -> DataFrame:
        metrics = [name for name, kind in table.dtypes if kind not in ("string", "array<string>") and name != item]
        values = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
        return table.select(F.lit(screen).alias("screen"), F.col(item).cast("string").alias("item"), shown.cast("string").alias("period"), F.inline(F.array(*values)))

    shown = F.lit(str(period) if period else latest["any"])
    chosen = reports.filter_equals(rows.where(F.col("period") == shown), bank_type=bank_type).where(F.col("ticker").rlike(search.upper()))
    newest = rows.where((F.col("period") == F.lit(latest["total"])) & F.col("total_score").isNotNull())
    sides = q.best_and_worst(newest, 10)
    trend = last_n_per_key(reports.filter_equals(rows, ticker=list(tickers)), ["ticker"], [F.col("period").desc()], 10)
    tables = [
        long(q.ranked_impacts(chosen), "impacts", "ticker", shown),
        long(q.ranked_scores(chosen), "scores", "ticker", shown),
        long(q.type_means(rows.where(F.col("period") == F.lit(latest["any"]))), "types", "bank_type", F.lit(latest["any"])),
        *[long(sides.where(F.col("side") == side), side, "ticker", F.lit(latest["total"])) for side in ("top", "bottom")],
        long(reports.score_histogram(newest, "top_line_score"), "top_line_histogram", "bin", F.lit(latest["total"])),
        long(reports.score_histogram(newest, "cost_score"), "cost_histogram", "bin", F.lit(latest["total"])),
        long(trend.select("ticker", "period", *q.BANK_TREND_METRICS), "trend", "ticker", F.col("period")),
    ]
    result = tables[0]
    for table in tables[1:]:
        result = result.unionByName(table)
    return result


# ---------------------------------------------------------------------------
# Reviews

SECTOR_MODEL = replace(attr.CORPORATE_MODEL, name="sector", subs={}, unrounded_impacts=())
CONTRIBUTIONS = ["gross_margin_contrib", "sga_contrib", "ie_contrib", "non_recurring_contrib"]


def sector_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Attribute each sector's combined profit change as if the sector were one company.

    Only companies with both profits and all four contributions count, so both sides cover the same ones.
    """
    amounts = ["base_pbt", "chg_pbt", *CONTRIBUTIONS]
    rows = q.workload(spark, root).scored.dropna(subset=["sector", *amounts])
    combined = rows.groupBy("sector", "year", "quarter", "comparison").agg(F.count(F.lit(1)).alias("companies"), *[F.sum(c).alias(c) for c in amounts])
    grown = attr.score(combined, SECTOR_MODEL).withColumn("pbt_growth_pct", attr.growth_pct(F.col("chg_pbt"), F.col("base_pbt")))
    return attr.impacts(grown, SECTOR_MODEL).select(
        "sector", "year", "quarter", "comparison", "companies", "base_pbt", F.col("chg_pbt").alias("pbt_change"), *CONTRIBUTIONS, "small_change",
        "gross_margin_score", "sga_score", "interest_score", "non_recurring_score", "total_score", "pbt_growth_pct", *q.MAIN_IMPACTS,
    )


def earnings_quality_screen(spark: SparkSession, root: str) -> DataFrame:
    """Companies and banks whose profit grew only through non-recurring items."""
    w = q.workload(spark, root)

    def changes(rows: DataFrame, model: str) -> DataFrame:
        return rows.select(F.lit(model).alias("model"), *q.CORPORATE_ROW_KEY, F.col("chg_pbt").alias("pbt_change"), (F.col("chg_pbt") - F.col("chg_non_recurring")).alias("core_change"), F.col("chg_non_recurring").alias("non_recurring_change"))

    both = changes(corp.period_changes(w.panel), "corporate").unionByName(changes(w.bank_quarterly, "bank"))
    return both.where("pbt_change > 0 and core_change <= 0")


def misaligned_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Company quarters whose baseline is not the calendar quarter that users expect, because quarters are missing."""
    by_time = Window.partitionBy("ticker").orderBy("period_idx")
    year_before = by_time.rangeBetween(-4, -4)
    panel = q.workload(spark, root).panel.select(
        *q.CORPORATE_KEY, "period_idx", "pbt",
        F.lag("period_idx", 1).over(by_time).alias("previous"), F.lag("period_idx", 4).over(by_time).alias("fourth"),
        F.count(F.lit(1)).over(year_before).alias("has_year_before"), F.max("pbt").over(year_before).alias("pbt_year_before"),
    )
    quarterly = F.col("comparison") == "QoQ"
    rows = row_baselines(panel, ["pbt"]).withColumns(
        {"oldest": F.when(quarterly, F.col("previous")).otherwise(F.col("fourth")), "expected": F.col("period_idx") - F.when(quarterly, 1).otherwise(4)}
    )

    def label(index: str) -> Column:
        return period_label(F.floor(F.col(index) / 4).cast("int"), F.col(index) % 4 + 1)

    calendar = F.when((F.col("comparison") == "YoY") & (F.col("has_year_before") > 0), attr.growth_pct(F.col("pbt") - F.col("pbt_year_before"), F.col("pbt_year_before")))
    return rows.where("oldest <> expected").select(
        *q.CORPORATE_ROW_KEY, label("oldest").alias("baseline_period"), label("expected").alias("expected_period"),
        (F.col("expected") - F.col("oldest")).cast("int").alias("quarters_off"),
        attr.growth_pct(F.col("pbt") - F.col("base_pbt"), F.col("base_pbt")).alias("pbt_growth_pct"), calendar.alias("calendar_growth_pct"),
    )


def keycode_near_misses(spark: SparkSession, root: str) -> DataFrame:
    """Posted line codes that differ from a known one only in case, white space or separators."""
    w = q.workload(spark, root)
    known = w.tables.line_codes.select(F.col("keycode").alias("known_keycode")).distinct()

    def plain(code: str) -> Column:
        return F.regexp_replace(F.lower(F.col(code)), r"(?U)[\s_./-]", "")

    unknown = w.current.join(known, F.col("keycode") == F.col("known_keycode"), "left_anti").withColumn("plain", plain("keycode"))
    return unknown.join(known.withColumn("plain", plain("known_keycode")), "plain").select(*q.CORPORATE_KEY, "keycode", "known_keycode", "value", "posting_id")


def results_digest(
    spark: SparkSession, root: str, since: str = "2024-10-15 00:00:00", until: str = "2024-11-30 00:00:00", comparison: str = "QoQ"
) -> DataFrame:
    """What filings between two instants changed in the scored results: new quarters and changed ones.

    Only companies with a posting in between are scored, once as of each instant.
    """
    tables = q.workload(spark, root).tables
    known = ledger_as_of(tables.ledger_postings, until)
    touched = known.where(F.col("posted_at") > F.lit(since).cast("timestamp")).select("ticker").distinct()
    postings = known.join(touched, "ticker", "left_semi")
    compared = ["pbt", "pbt_growth_pct", *q.MAIN_IMPACTS]
    after = corp.corporate_scored(tables.replace(ledger_postings=postings), (comparison,)).select(*q.CORPORATE_KEY, *compared)
    before = corp.corporate_scored(tables.replace(ledger_postings=ledger_as_of(postings, since)), (comparison,)).select(
        *q.CORPORATE_KEY, *[F.col(c).alias(f"{c}_before") for c in compared], F.lit(True).alias("known_before")
    )

    def differs(c: str) -> Column:
        new, old = F.col(c), F.col(f"{c}_before")
        return (new.isNull() != old.isNull()) | F.coalesce(F.abs(new - old) > 1e-9 * F.greatest(F.abs(new), F.abs(old)), F.lit(False))

    changed = differs(compared[0])
    for c in compared[1:]:
        changed = changed | differs(c)
    driver, _ = reports.primary_driver_columns()
    return after.join(before, q.CORPORATE_KEY, "left").where(F.col("known_before").isNull() | changed).select(
        *q.CORPORATE_KEY, F.when(F.col("known_before").isNull(), "new").otherwise("changed").alias("change"),
        F.col("pbt_before"), F.col("pbt").alias("pbt_after"), F.col("pbt_growth_pct_before").alias("growth_before"), F.col("pbt_growth_pct").alias("growth_after"),
        F.when(F.col("pbt_growth_pct") > 0, driver).alias("driver"),
    )

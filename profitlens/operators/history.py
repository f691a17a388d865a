"""The corporate panel and its scores as they stood at every instant.

A posting changes one quarter of one company. Its scores change, and so may
those of the next four quarters, whose baselines reach back to it. Only these
rows are scored again at each instant, from the panel as it was known then.
Every step works per (company, quarter) or per (company, instant), so a company
that is posted constantly is spread over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profitlens.functions import nan_to_null
from profitlens.operators.baselines import ROW_COMPARISONS
from profitlens.operators.ledger import PERIOD_KEY, mapped_postings, valid_postings
from profitlens.operators.panel import CORPORATE_LINES


def line_versions(postings: DataFrame, line_codes: DataFrame) -> DataFrame:
    """Per company quarter and instant, all model lines as they stood from then on: (key, since, lines).

    Only instants that change a line are kept. A line fed by several codes takes
    the greatest of their values at the time. ``line_codes`` is the fixed
    dictionary, whose few model codes become one column each.
    """
    codes = line_codes.where(F.col("line").isNotNull()).select("keycode", "line").distinct().orderBy("line", "keycode").collect()
    rows = valid_postings(mapped_postings(postings, line_codes)).select(*PERIOD_KEY, "keycode", F.col("posted_at").alias("since"), "posting_id", nan_to_null("value").alias("value"))
    # The largest posting of an instant counts, even if its value is missing.
    posted = [F.max(F.when(F.col("keycode") == c["keycode"], F.struct("posting_id", "value"))).alias(f"code{i}") for i, c in enumerate(codes)]
    instants = rows.groupBy(*PERIOD_KEY, "since").agg(*posted)
    by_time = Window.partitionBy(*PERIOD_KEY).orderBy("since")
    known = instants.select(*PERIOD_KEY, "since", *[F.last(f"code{i}", ignorenulls=True).over(by_time)["value"].alias(f"code{i}") for i in range(len(codes))])

    def line(name: str) -> Column:
        values = [F.col(f"code{i}") for i, c in enumerate(codes) if c["line"] == name] or [F.lit(None).cast("double")]
        return (F.greatest(*values) if len(values) > 1 else values[0]).alias(name)

    states = known.select(*PERIOD_KEY, "since", F.struct(*map(line, CORPORATE_LINES)).alias("lines"))
    before = F.lag("lines").over(by_time)
    return states.withColumn("before", before).where(F.col("before").isNull() | ~F.col("lines").eqNullSafe(F.col("before"))).drop("before")


def reach(comparisons) -> int:
    """How many rows back the baselines of these comparisons go."""
    return max(back for name in comparisons for back in ROW_COMPARISONS[name])


def panels_at_changes(versions: DataFrame, comparisons) -> DataFrame:
    """The company's panel around each change, at its instant: (ticker, at, year, quarter, new, changed, lines).

    ``changed`` rows got their lines at this instant; ``new`` ones did not exist before.
    A change moves its own row and those whose baselines reach back to it; their
    baselines need as many rows before it. So each change brings these few
    rows, however many quarters the company has.
    """
    firsts = versions.groupBy(*PERIOD_KEY).agg(F.min("since").alias("first"))
    quarters = firsts.groupBy("ticker").agg(F.sort_array(F.collect_list(F.struct("year", "quarter", "first"))).alias("quarters"))
    instants = versions.groupBy("ticker", F.col("since").alias("at")).agg(F.collect_set(F.struct("year", "quarter")).alias("changed"))
    known = instants.join(quarters, "ticker").withColumn("known", F.filter("quarters", lambda q: q["first"] <= F.col("at")))
    place = F.transform("known", lambda q, i: F.when(F.array_contains("changed", F.struct(q["year"].alias("year"), q["quarter"].alias("quarter"))), i))
    placed = known.withColumn("places", F.array_compact(place))
    near = F.filter("known", lambda q, i: F.exists("places", lambda p: F.abs(p - i) <= reach(comparisons)))
    asked = placed.select("ticker", "at", F.explode(near).alias("q")).select("ticker", "q.year", "q.quarter", "at", F.lit(None).cast(versions.schema["lines"].dataType).alias("lines"), (F.col("q.first") == F.col("at")).alias("new"))
    stated = versions.select(*PERIOD_KEY, F.col("since").alias("at"), "lines", F.lit(None).cast("boolean").alias("new"))
    # Rows of one instant are peers, so a change counts at its own instant.
    until = Window.partitionBy(*PERIOD_KEY).orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    state = F.last(F.when(F.col("new").isNull(), F.struct(F.col("at").alias("since"), "lines")), ignorenulls=True).over(until)
    found = stated.unionByName(asked).withColumn("state", state).where("new is not null and state is not null")
    return found.select("ticker", "at", "year", "quarter", "new", (F.col("state.since") == F.col("at")).alias("changed"), "state.lines.*")


def touched_comparisons(comparisons, entity: str = "snapshot") -> Column:
    """The comparisons whose scores may move with the panel's changes, per row.

    Those are the ones of a changed row, those whose baseline uses one, and those
    whose baseline reaches over a new row, which shifts it.
    """
    in_order = Window.partitionBy(entity).orderBy("period_idx")

    def touched(name: str) -> Column:
        uses = [F.lag("changed", back, False).over(in_order) for back in ROW_COMPARISONS[name]]
        shifts = [F.lag("new", back, False).over(in_order) for back in range(1, reach([name]))]
        return reduce(Column.__or__, [*uses, *shifts], F.col("changed"))

    return F.array_compact(F.array(*(F.when(touched(name), name) for name in comparisons)))


def differs(new: Column, old: Column, tolerance: float = 1e-9) -> Column:
    """Exactly one is null, or they are further apart than ``tolerance`` of the larger."""
    return (new.isNull() != old.isNull()) | F.coalesce(F.abs(new - old) > tolerance * F.greatest(F.abs(new), F.abs(old)), F.lit(False))


def validity_intervals(rows: DataFrame, key: list[str], values: list[str], at: str = "at") -> DataFrame:
    """Merge consecutive equal versions of a row into one, valid from ``valid_from`` until just before ``valid_to`` (null: still)."""
    by_time = Window.partitionBy(*key).orderBy(at)
    number = {f.name: f.dataType.simpleString() != "boolean" for f in rows.schema}
    old = {c: F.lag(c).over(by_time) for c in values}
    changed = reduce(Column.__or__, [differs(F.col(c), old[c]) if number[c] else ~F.col(c).eqNullSafe(old[c]) for c in values])
    kept = rows.withColumn("changed", F.lag(at).over(by_time).isNull() | changed).where("changed").drop("changed")
    return kept.withColumn("valid_to", F.lead(at).over(by_time)).withColumnRenamed(at, "valid_from")

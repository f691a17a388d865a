"""The attribution kernel: split a profit change among income-statement components.

For every (entity, period, comparison) row with a profit change ``d``:

1. **Contributions**: each component's raw change in money.
2. **Small-change floor**: ``small_change = |d| < T``; the denominator is
   ``max(|d|, T)``, NULL when ``d`` is 0 or NULL.
3. **Scores**: ``contribution / denominator * 100``.
4. Optional **cap** (banks): clip scores to ``[-cap, cap]`` and flag the row.
5. **Rescale**: on small-change rows with a total, multiply every score by
   ``(+100 if d > 0 else -100) / total`` so the main scores add to +/-100; a
   zero total makes them NULL.
6. **Round** half-even to one decimal; ``total_score`` rounds the unrounded sum.
7. **Growth** ``d / |base| * 100`` (0 without a usable base) and **impacts**:
   ``round(score * |growth| / 100)``, so impacts add up to the growth rate.

One kernel serves every model: an :class:`AttributionModel` names the main
components (which sum to the profit change), the sub-components (which split a
main one) and the threshold and cap. Corporate and bank are two descriptions;
a third model is one more description. Every step is a column expression on
the same row, so the whole kernel is a single projection after the baseline
window: no shuffle, no Python at run time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from profitlens.functions import clip, round1, safe_div, sum_all
from profitlens.operators.panel import margin_percent

# Profit changes below this (50 billion, in VND) are "small": scores are
# divided by the threshold instead, then rescaled to total +/-100.
SMALL_CHANGE_THRESHOLD = 50e9


@dataclass(frozen=True)
class AttributionModel:
    """Description of one attribution model.

    ``main`` and ``subs`` map a score name to a column expression giving the
    raw money contribution on a baseline row. ``derived`` adds scores computed
    from other scores (before capping). ``unrounded_impacts`` names scores
    whose impact uses the score before rounding.
    """

    name: str
    main: dict[str, Callable[[], Column]]
    subs: dict[str, Callable[[], Column]] = field(default_factory=dict)
    derived: Callable[[dict[str, Column]], dict[str, Column]] | None = None
    threshold: float = SMALL_CHANGE_THRESHOLD
    cap: float | None = None
    unrounded_impacts: tuple[str, ...] = ()
    change: str = "chg_pbt"
    base: str = "base_pbt"

    def score_names(self) -> list[str]:
        names = list(self.main) + list(self.subs)
        if self.derived is not None:
            placeholder = {n: F.lit(0.0) for n in names}
            names += [n for n in self.derived(placeholder) if n not in names]
        return names


def small_change_floor(d: Column, threshold: float) -> tuple[Column, Column]:
    """``(small_change, denominator)`` for a profit change ``d``."""
    small = F.coalesce(F.abs(d) < F.lit(threshold), F.lit(False))
    denominator = F.when(d != F.lit(0.0), F.greatest(F.abs(d), F.lit(threshold)))
    return small, denominator


def growth_pct(change: Column, base: Column) -> Column:
    """Growth in percent of the absolute base; 0 when the base is 0 or missing."""
    return F.when(base.isNull() | (base == F.lit(0.0)), F.lit(0.0)).otherwise(
        safe_div(change, F.abs(base)) * F.lit(100.0)
    )


def apply_floor(df: DataFrame, model: AttributionModel) -> DataFrame:
    """Step 2: ``small_change`` and the working ``_denominator``."""
    small, denominator = small_change_floor(F.col(model.change), model.threshold)
    return df.withColumns({"small_change": small, "_denominator": denominator})


def normalized_scores(df: DataFrame, model: AttributionModel) -> DataFrame:
    """Step 3: every contribution as a percentage of the denominator (``_s_<name>``), then derived scores."""
    raw = {
        f"_s_{name}": safe_div(contribution(), F.col("_denominator")) * F.lit(100.0)
        for name, contribution in {**model.main, **model.subs}.items()
    }
    df = df.withColumns(raw)
    if model.derived is not None:
        current = {n: F.col(f"_s_{n}") for n in [*model.main, *model.subs]}
        df = df.withColumns({f"_s_{n}": c for n, c in model.derived(current).items()})
    return df


def cap_scores(df: DataFrame, model: AttributionModel) -> DataFrame:
    """Step 4: clip every score to ``[-cap, cap]``; ``capped`` flags the row, ``capped_scores`` names them."""
    if model.cap is None:
        return df
    names = model.score_names()
    current = {n: F.col(f"_s_{n}") for n in names}
    exceeded = [F.abs(current[n]) > F.lit(model.cap) for n in names]
    any_exceeded = exceeded[0]
    for e in exceeded[1:]:
        any_exceeded = any_exceeded | e
    over = F.array(*[F.when(F.abs(current[n]) > F.lit(model.cap), F.lit(n)) for n in names])
    return df.withColumns(
        {
            "capped": F.coalesce(any_exceeded, F.lit(False)),
            "capped_scores": F.filter(over, lambda name: name.isNotNull()),
            **{f"_s_{n}": clip(current[n], model.cap) for n in names},
        }
    )


def rescale_scores(df: DataFrame, model: AttributionModel) -> DataFrame:
    """Step 5: on small-change rows with a total, scale every score so the main ones total +/-100.

    Rows that are not rescaled keep their scores (``x * 1.0 == x`` exactly). A
    zero total gives a NULL factor and therefore NULL scores. Unrounded
    results are kept as ``_raw_<name>``.
    """
    names = model.score_names()
    d = F.col(model.change)
    df = df.withColumn("_total", sum_all([F.col(f"_s_{n}") for n in model.main]))
    target = F.when(d > F.lit(0.0), F.lit(100.0)).otherwise(F.lit(-100.0))
    factor = F.when(F.col("small_change") & F.col("_total").isNotNull(), safe_div(target, F.col("_total"))).otherwise(
        F.lit(1.0)
    )
    df = df.withColumn("_factor", factor)
    return df.withColumns({f"_raw_{n}": F.col(f"_s_{n}") * F.col("_factor") for n in names})


def round_scores(df: DataFrame, model: AttributionModel) -> DataFrame:
    """Step 6: ``<name>_score`` rounded half-even to 0.1; ``total_score`` rounds the unrounded main sum."""
    names = model.score_names()
    rounded = {f"{n}_score": round1(f"_raw_{n}") for n in names}
    rounded["total_score"] = round1(sum_all([F.col(f"_raw_{n}") for n in model.main]))
    return df.withColumns(rounded).drop("_denominator", "_total", "_factor", *[f"_s_{n}" for n in names])


def score(df: DataFrame, model: AttributionModel) -> DataFrame:
    """Steps 2-6 of the kernel; adds ``small_change``, (``capped``), the scores and ``total_score``.

    Intermediate unrounded scores are kept as ``_raw_<name>`` for impacts that
    need them, and dropped by :func:`drop_work_columns`.
    """
    for stage in (apply_floor, normalized_scores, cap_scores, rescale_scores, round_scores):
        df = stage(df, model)
    return df


def impacts(df: DataFrame, model: AttributionModel, growth_col: str = "pbt_growth_pct") -> DataFrame:
    """Step 7: ``<name>_impact`` for every score and ``total_impact`` over the main ones."""
    g = F.abs(F.col(growth_col))
    names = [n for n in model.score_names() if n in model.main or n in model.subs]
    cols = {}
    for n in names:
        s = F.col(f"_raw_{n}") if n in model.unrounded_impacts else F.col(f"{n}_score")
        cols[f"{n}_impact"] = round1(safe_div(s * g, F.lit(100.0)))
    df = df.withColumns(cols)
    df = df.withColumn("total_impact", round1(sum_all([F.col(f"{n}_impact") for n in model.main])))
    return df


def drop_work_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_raw_")])


# ---------------------------------------------------------------------------
# Corporate model: gross margin, overhead, interest and one-off items.


def corporate_contributions(df: DataFrame) -> DataFrame:
    """Raw money contributions and the revenue-growth / margin-expansion split.

    Needs ``net_revenue``, ``gross_margin`` and their ``base_``/``chg_`` columns.
    Both split terms are 0 when the baseline margin is unknown.
    """
    gm_pct = margin_percent(F.col("gross_margin"), F.col("net_revenue"))
    base_gm_pct = margin_percent(F.col("base_gross_margin"), F.col("base_net_revenue"))
    df = df.withColumns({"gm_pct": gm_pct, "base_gm_pct": base_gm_pct})
    no_base = F.col("base_gm_pct").isNull()
    df = df.withColumns(
        {
            "gross_margin_contrib": F.col("chg_gross_margin"),
            "sga_contrib": F.col("chg_sga"),
            "ie_contrib": F.col("chg_ie"),
            "non_recurring_contrib": F.col("chg_non_recurring"),
            "revenue_growth": F.when(no_base, F.lit(0.0)).otherwise(
                F.col("chg_net_revenue") * safe_div(F.col("base_gm_pct"), F.lit(100.0))
            ),
            "margin_expansion": F.when(no_base, F.lit(0.0)).otherwise(
                F.col("net_revenue") * safe_div(F.col("gm_pct") - F.col("base_gm_pct"), F.lit(100.0))
            ),
        }
    )
    return df.withColumn(
        "residual", F.col("revenue_growth") + F.col("margin_expansion") - F.col("chg_gross_margin")
    )


CORPORATE_MODEL = AttributionModel(
    name="corporate",
    main={
        "gross_margin": lambda: F.col("gross_margin_contrib"),
        "sga": lambda: F.col("sga_contrib"),
        "interest": lambda: F.col("ie_contrib"),
        "non_recurring": lambda: F.col("non_recurring_contrib"),
    },
    subs={
        "revenue_growth": lambda: F.col("revenue_growth"),
        "margin_expansion": lambda: F.col("margin_expansion"),
    },
    unrounded_impacts=("revenue_growth", "margin_expansion"),
)

# Measures that get a baseline in the corporate model.
CORPORATE_MEASURES = ["net_revenue", "gross_margin", "sga", "ie", "non_recurring", "pbt", "npatmi"]


# ---------------------------------------------------------------------------
# Bank model: top line (interest and fee income), costs (opex and provisions)
# and non-recurring income, with interest income split into loan growth and
# margin change.


def bank_contributions(df: DataFrame) -> DataFrame:
    """Loan growth (midpoint method, 0 when the midpoint is 0) and NIM change in basis points."""
    midpoint = (F.col("loan") + F.col("base_loan")) / F.lit(2.0)
    loan_growth = F.when(midpoint == F.lit(0.0), F.lit(0.0)).otherwise(
        safe_div(F.col("loan") - F.col("base_loan"), midpoint) * F.lit(100.0)
    )
    return df.withColumns(
        {
            "loan_growth_pct": loan_growth,
            "nim_change_bps": (F.col("nim") - F.col("base_nim")) * F.lit(100.0),
        }
    )


def _bank_derived(scores: dict[str, Column]) -> dict[str, Column]:
    loan = F.col("loan_growth_pct") / F.lit(2.0)
    return {"loan": loan, "nim": scores["nii"] - loan}


BANK_MODEL = AttributionModel(
    name="bank",
    main={
        "top_line": lambda: F.col("chg_core_toi"),
        "cost": lambda: F.col("chg_opex") + F.col("chg_provision"),
        "non_recurring": lambda: F.col("chg_non_recurring"),
    },
    subs={
        "nii": lambda: F.col("chg_nii"),
        "fee": lambda: F.col("chg_fees"),
        "opex": lambda: F.col("chg_opex"),
        "provision": lambda: F.col("chg_provision"),
    },
    derived=_bank_derived,
    cap=500.0,
)

# Measures that get a baseline in the bank model.
BANK_MEASURES_FOR_BASELINE = ["core_toi", "pbt", "opex", "provision", "non_recurring", "nii", "fees", "loan", "nim"]


def bank_impacts(df: DataFrame) -> DataFrame:
    """Bank impacts: seven weighted ones, plus loan and NIM impacts that are never weighted."""
    df = impacts(df, BANK_MODEL)
    return df.withColumns(
        {
            "loan_impact": round1(F.col("loan_growth_pct") / F.lit(2.0)),
        }
    ).withColumn("nim_impact", round1(F.col("nii_impact") - F.col("loan_impact")))

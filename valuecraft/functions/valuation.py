"""Growth-rate and discounted-cash-flow formulas as native Column expressions.

No Python runs per row: every formula is built from ``pyspark.sql.functions``
so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from valuecraft.config import DEFAULT_SETTINGS, Settings
from valuecraft.functions.numeric import col, round_half_away


def signed_cagr(current: Column | str, past: Column | str, years: Column | str | int) -> Column:
    """Compound annual growth from ``past`` to ``current`` over ``years``, signed.

    Extends the usual rate to negative values, rounded to 4 decimals:
    NULL when either value is 0; (c/p)^(1/n) - 1 when both are positive;
    ((c - p + |p|)/|p|)^(1/n) - 1 when c > p (so p < 0); -((|c|/|p|)^(1/n) - 1)
    when c < p < 0; (c/p)/n when c < 0 < p; NULL otherwise (equal negatives, NULLs).
    """
    c = col(current).cast("double")
    p = col(past).cast("double")
    n = (F.lit(years) if isinstance(years, int) else col(years)).cast("double")
    inv = F.lit(1.0) / n
    rate = (
        F.when((c == 0) | (p == 0), F.lit(None).cast("double"))
        .when((c > 0) & (p > 0), F.pow(c / p, inv) - 1)
        .when(c > p, F.pow((c - p + F.abs(p)) / F.abs(p), inv) - 1)
        .when((c < p) & (p < 0), -(F.pow(F.abs(c) / F.abs(p), inv) - 1))
        .when((c < 0) & (p > 0), (c / p) / n)
    )
    return round_half_away(rate, 4)


def valid_growth_base(*metrics: Column | str) -> Column:
    """A base row is usable when every metric is non-NULL and non-zero; negatives pass."""
    ok = None
    for m in metrics:
        t = col(m).isNotNull() & (col(m) != 0)
        ok = t if ok is None else (ok & t)
    return ok


def dcf_raw(
    fcf: Column | str,
    growth: Column | str,
    assets: Column | str,
    rate: Column | float | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> Column:
    """Unrounded DCF value: discounted flows f(1+g)^i for i = 1..N, a terminal
    value of ``terminal_multiple`` times year N's flow discounted N years, plus assets.

    The terms are unrolled (no closed-form geometric sum, which divides by zero
    at g = r). A NULL growth gives NULL.
    """
    f = col(fcf).cast("double")
    g = col(growth).cast("double")
    a = col(assets).cast("double")
    r = F.lit(settings.discount_rate if rate is None else rate) if not isinstance(rate, Column) else rate
    total = None
    for i in range(1, settings.dcf_years + 1):
        term = f * F.pow(1 + g, i) / F.pow(1 + r, i)
        total = term if total is None else total + term
    n = settings.dcf_years
    terminal = f * F.pow(1 + g, n) * settings.terminal_multiple / F.pow(1 + r, n)
    return total + terminal + a


def dcf_value(fcf, growth, assets, rate=None, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """DCF value rounded half away from zero to a whole number (still a double)."""
    return round_half_away(dcf_raw(fcf, growth, assets, rate, settings), 0)


def clamp_value(raw: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Stored value: min(raw, cap) when raw > 0, else 0 (NULL included), as DECIMAL(38,0)."""
    v = col(raw)
    clamped = F.when(v > 0, F.least(v, F.lit(settings.value_cap))).otherwise(F.lit(0.0))
    return F.round(clamped, 0).cast("decimal(38,0)")


def capped_ratio(cap: Column | str, value: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """min(round(cap / value, 4), ratio_cap) when value > 0, else 0.

    A NULL cap keeps NULL (Spark's ``least`` would skip it, so the cap is a ``when``).
    """
    c = col(cap).cast("double")
    v = col(value).cast("double")
    r = F.round(c / v, 4)
    capped = F.when(r > settings.ratio_cap, F.lit(settings.ratio_cap)).otherwise(r)
    return F.when(v > 0, capped).otherwise(F.lit(0.0))


def live_ratio(cap: Column | str, value: Column | str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Ratio of the live path: NULL when a factor is NULL, 0 when value <= 0."""
    c = col(cap).cast("double")
    v = col(value).cast("double")
    r = F.round(c / v, 4)
    capped = F.when(r > settings.ratio_cap, F.lit(settings.ratio_cap)).otherwise(r)
    return (
        F.when(c.isNull() | v.isNull(), F.lit(None).cast("double"))
        .when(v > 0, capped)
        .otherwise(F.lit(0.0))
    )


def _dcf_sql(f: str, g: str, a: str, r: str, settings: Settings) -> str:
    """The unrolled DCF sum as SQL text, for use inside a higher-order lambda."""
    terms = [f"{f} * power(1 + {g}, {i}) / power(1 + {r}, {i})" for i in range(1, settings.dcf_years + 1)]
    n = settings.dcf_years
    terms.append(f"{f} * power(1 + {g}, {n}) * {settings.terminal_multiple} / power(1 + {r}, {n})")
    return "(" + " + ".join(terms) + f" + {a})"


def bisect_root(
    fn_sql, lo: float, hi: float, target: str, increasing: bool, steps: int = 64,
) -> Column:
    """Root of fn(x) = target on [lo, hi] by bisection inside one SQL expression.

    ``fn_sql(x)`` returns SQL text of the function at x. The search runs as an
    ``aggregate`` over a fixed number of halvings, so it stays a JVM expression.
    NULL when the target is outside [fn(lo), fn(hi)] (or reversed for a
    decreasing function) or any input is NULL.
    """
    mid = "((acc.lo + acc.hi) / 2D)"
    if increasing:
        go_right = f"{fn_sql(mid)} < {target}"
    else:
        go_right = f"{fn_sql(mid)} > {target}"
    search = (
        f"aggregate(sequence(1, {steps}), named_struct('lo', {lo}D, 'hi', {hi}D), "
        f"(acc, k) -> IF({go_right}, named_struct('lo', {mid}, 'hi', acc.hi), "
        f"named_struct('lo', acc.lo, 'hi', {mid})))"
    )
    f_lo, f_hi = fn_sql(f"{lo}D"), fn_sql(f"{hi}D")
    if increasing:
        inside = f"{target} >= {f_lo} AND {target} <= {f_hi}"
    else:
        inside = f"{target} <= {f_lo} AND {target} >= {f_hi}"
    root = f"(({search}).lo + ({search}).hi) / 2D"
    return F.expr(f"CASE WHEN {inside} THEN {root} END")


def implied_growth(fcf: str, assets: str, cap: str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Growth g in ``settings.growth_range`` at which the DCF value equals ``cap``.

    For positive cash flow the value rises with g, so the root is unique.
    NULL when fcf <= 0, cap is NULL, or no root lies in the range.
    """
    lo, hi = settings.growth_range
    r = f"{settings.discount_rate}D"
    root = bisect_root(lambda x: _dcf_sql(f"CAST({fcf} AS DOUBLE)", x, f"CAST({assets} AS DOUBLE)", r, settings),
                       lo, hi, f"CAST({cap} AS DOUBLE)", increasing=True)
    return F.when((F.col(fcf) > 0) & F.col(cap).isNotNull(), root)


def implied_rate(fcf: str, growth: str, assets: str, cap: str, settings: Settings = DEFAULT_SETTINGS) -> Column:
    """Discount rate r in ``settings.rate_range`` at which the DCF value equals ``cap``.

    For positive cash flow and growth above -1 the value falls as r rises, so
    the root is unique. NULL when fcf <= 0, growth is NULL or <= -1, cap is
    NULL, or no root lies in the range.
    """
    lo, hi = settings.rate_range
    root = bisect_root(
        lambda x: _dcf_sql(f"CAST({fcf} AS DOUBLE)", f"CAST({growth} AS DOUBLE)", f"CAST({assets} AS DOUBLE)", x, settings),
        lo, hi, f"CAST({cap} AS DOUBLE)", increasing=False,
    )
    return F.when((F.col(fcf) > 0) & (F.col(growth) > -1) & F.col(cap).isNotNull(), root)

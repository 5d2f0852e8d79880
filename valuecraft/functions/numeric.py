"""Rounding and number-to-text helpers as native Column expressions.

Spark's ``round`` rounds half away from zero on the shortest decimal form of a
double, which is the number as written for the values landed here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuecraft.config import HIGH_PRECISION_MARKERS


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def no_negative_zero(c: Column | str) -> Column:
    """Map -0.0 to 0.0 so equal values hash and print alike."""
    c = col(c)
    return F.when(c == 0, F.lit(0.0)).otherwise(c)


def round_half_away(c: Column | str, scale: int = 0) -> Column:
    return no_negative_zero(F.round(col(c), scale))


def round_to_long(c: Column | str) -> Column:
    """Round half away from zero, then cast; a bare cast would truncate."""
    return F.round(col(c), 0).cast("long")


def price_scale(ticker: Column | str) -> Column:
    """2 decimals, or 8 for symbols whose upper-cased text names a crypto pair."""
    up = F.upper(col(ticker))
    crypto = None
    for marker in HIGH_PRECISION_MARKERS:
        hit = up.contains(marker)
        crypto = hit if crypto is None else (crypto | hit)
    return F.when(crypto, F.lit(8)).otherwise(F.lit(2))


def round_price(c: Column | str, ticker: Column | str) -> Column:
    """Round a price or volume to the export precision of its symbol."""
    c = col(c)
    return F.when(price_scale(ticker) == 8, F.round(c, 8)).otherwise(F.round(c, 2))


def fixed_decimals(c: Column | str, scale: int) -> Column:
    """Text with exactly ``scale`` decimals, rounded half away from zero."""
    return F.format_string(f"%.{scale}f", no_negative_zero(F.round(col(c), scale)))


def price_text(c: Column | str, ticker: Column | str) -> Column:
    return F.when(price_scale(ticker) == 8, fixed_decimals(c, 8)).otherwise(fixed_decimals(c, 2))


_NUMBER_PARTS = r"^(-?)(\d+)(?:\.(\d*))?(?:E(-?\d+))?$"


def with_plain_number_text(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace double ``columns`` by their shortest decimal text, never in exponent form.

    Spark prints a double in its shortest round-tripping form but switches to
    ``1.5E9`` style outside [1e-3, 1e7); the point is moved to undo that, then
    trailing zeros and a trailing point are dropped: 1500000000, 12.5, -0.25.
    NULL stays NULL. The work is split over a few projections so each piece is
    computed once per value.
    """
    parts = {}
    for i, c in enumerate(columns):
        text = no_negative_zero(F.col(c).cast("double")).cast("string")
        parts[c] = f"__num{i}"
        df = df.withColumn(parts[c], F.struct(
            F.regexp_extract(text, _NUMBER_PARTS, 1).alias("sign"),
            F.regexp_extract(text, _NUMBER_PARTS, 2).alias("int"),
            F.regexp_extract(text, _NUMBER_PARTS, 3).alias("frac"),
            F.coalesce(F.regexp_extract(text, _NUMBER_PARTS, 4).try_cast("int"), F.lit(0)).alias("exp"),
            text.isNull().alias("null"),
        ))
    for c in columns:
        p = F.col(parts[c])
        digits = F.concat(p["int"], p["frac"])
        df = df.withColumn(parts[c], F.struct(
            p["sign"].alias("sign"), p["null"].alias("null"), digits.alias("digits"),
            (F.length(p["int"]) + p["exp"]).alias("point")))
    for c in columns:
        p = F.col(parts[c])
        d, point, n = p["digits"], p["point"], F.length(p["digits"])
        placed = (
            F.when(point >= n, F.concat(d, F.repeat(F.lit("0"), point - n)))
            .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), d))
            .otherwise(F.concat(d.substr(F.lit(1), point), F.lit("."), d.substr(point + 1, n)))
        )
        df = df.withColumn(parts[c], F.struct(p["sign"].alias("sign"), p["null"].alias("null"),
                                              placed.alias("text")))
    for c in columns:
        p = F.col(parts[c])
        t = p["text"]
        t = F.when(F.instr(t, ".") > 0, F.regexp_replace(t, r"\.?0*$", "")).otherwise(t)
        t = F.regexp_replace(t, r"^0+(\d)", "$1")
        signed = F.when((p["sign"] == "-") & (t != "0"), F.concat(F.lit("-"), t)).otherwise(t)
        df = df.withColumn(c, F.when(p["null"], F.lit(None).cast("string")).otherwise(signed)).drop(parts[c])
    return df


def shorten_amount(c: Column | str) -> Column:
    """Amount as text with 2 decimals and T (>= 1e12), B (>= 1e9) or M."""
    x = col(c).cast("double")
    return (
        F.when(x >= 1e12, F.concat(fixed_decimals(x / 1e12, 2), F.lit("T")))
        .when(x >= 1e9, F.concat(fixed_decimals(x / 1e9, 2), F.lit("B")))
        .otherwise(F.concat(fixed_decimals(x / 1e6, 2), F.lit("M")))
    )

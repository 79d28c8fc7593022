"""Ordering and printing of PageRank scores.

Ranks computed by different plans differ in the last bits, so rankings compare
them at 12 significant digits and break ties by title in byte order.  Reports
print a rank the way the JVM prints a double: the shortest decimal that reads
back as the same value, in exponent form below 1e-3 and from 1e7.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNIFICANT_DIGITS = 12


def rank_order_key(c: Column | str) -> Column:
    """``c`` rounded to 12 significant digits (decimal rounding in the JVM)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.format_string(f"%.{SIGNIFICANT_DIGITS - 1}e", c).cast("double")


def rank_ordering(rank: str = "rank", title: str = "title") -> list[Column]:
    """Sort expressions: best rank first, ties by title ascending."""
    return [rank_order_key(rank).desc(), F.col(title).asc()]


def jvm_double_string(x: float) -> str:
    """Print a double as the JVM's shortest-repr ``Double.toString`` does.

    Plain notation with at least one fractional digit for 1e-3 <= |x| < 1e7,
    otherwise ``d.dddE[-]n``.
    """
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    # repr gives the shortest digits that read back as the same double.
    digits_tuple, exponent = Decimal(repr(abs(x))).normalize().as_tuple()[1:]
    digits = "".join(str(d) for d in digits_tuple)
    point = len(digits) + exponent  # position of the decimal point
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            text = "0." + "0" * (-point) + digits
        elif point >= len(digits):
            text = digits + "0" * (point - len(digits)) + ".0"
        else:
            text = digits[:point] + "." + digits[point:]
        return sign + text
    mantissa = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mantissa}E{point - 1}"


def _shortest_scientific(c: Column) -> Column:
    """``%.Ne`` text with the fewest digits that reads back as ``c``.

    The candidates are built by one array lambda over the precisions 0..16,
    which keeps the expression small however often it is referenced.
    """
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda p: F.call_function("format_string",
                                  F.concat(F.lit("%."), p.cast("string"), F.lit("e")), c))
    exact = F.filter(candidates, lambda text: text.cast("double") == c)
    return F.coalesce(F.try_element_at(exact, F.lit(1)), F.format_string("%.16e", c))


def jvm_double_text(c: Column | str) -> Column:
    """Column version of :func:`jvm_double_string` for finite doubles.

    The digits come from the shortest ``%.Ne`` rendering that reads back as
    the same double, then they are laid out the JVM way.
    """
    c = F.col(c) if isinstance(c, str) else c
    sci = _shortest_scientific(F.abs(c))
    mantissa = F.regexp_replace(F.regexp_extract(sci, r"^([0-9.]+)e", 1), r"\.", "")
    digits = F.regexp_replace(mantissa, r"0+\z", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exponent = F.regexp_extract(sci, r"e([-+][0-9]+)\z", 1).cast("int")
    point = exponent + 1
    n = F.length(digits)
    plain = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), point),
                            F.lit("."), F.substr(digits, point + 1)))
    )
    rest = F.substr(digits, F.lit(2))
    scientific = F.concat(F.substr(digits, F.lit(1), F.lit(1)), F.lit("."),
                          F.when(rest == "", F.lit("0")).otherwise(rest),
                          F.lit("E"), exponent.cast("string"))
    magnitude = F.abs(c)
    body = F.when((magnitude >= 1e-3) & (magnitude < 1e7), plain).otherwise(scientific)
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return (F.when(c.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(c), F.lit("NaN"))
            .when(c == float("inf"), F.lit("Infinity"))
            .when(c == float("-inf"), F.lit("-Infinity"))
            .when(c == 0, F.lit("0.0"))
            .otherwise(F.concat(sign, body)))

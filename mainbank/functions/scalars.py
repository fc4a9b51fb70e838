"""Column expressions used by the scoring rules.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; no row ever enters a Python worker.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from mainbank.config import WHITESPACE

NUMERIC = "decimal(38,9)"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_strict(c: Column | str, dtype: str, what: str = "value") -> Column:
    """Cast to a whole-number type that fails the job on a non-NULL value that is no whole number or too large.

    The text is checked, so '12.5' and '12.0000000001' fail whatever the type would round them to, whether
    or not ANSI mode is on.
    """
    v = col(c)
    # Zeros in front are no digits of the number; a type of 38 digits would overflow on them.
    text = F.regexp_replace(F.btrim(v.cast("string")), r"^([+-]?)0+(?=\d)", "$1")
    converted = F.when(text.rlike(r"^[+-]?\d+(\.0*)?$"), F.substring_index(text, ".", 1)).try_cast(dtype)
    return F.when(
        v.isNotNull() & converted.isNull(),
        F.raise_error(F.concat(F.lit(f"cannot convert {what} to {dtype}: "), v.cast("string"))),
    ).otherwise(converted)


def cast_safe(c: Column | str, dtype: str = NUMERIC) -> Column:
    """Cast that gives NULL for a value that does not convert."""
    return col(c).try_cast(dtype)


def trim_ws(c: Column | str, chars: str = WHITESPACE) -> Column:
    """Strip surrounding spaces, tabs and line breaks; inner characters stay."""
    return F.btrim(col(c), F.lit(chars))


def numeric_value(c: Column | str) -> Column:
    """Exact numeric value of a code held as text, ignoring surrounding white space; NULL if none."""
    return cast_safe(trim_ws(c))


def upper_equals(c: Column | str, value: str) -> Column:
    """Case-insensitive whole-value match (a LIKE pattern without wildcards)."""
    return F.upper(col(c)) == F.lit(value.upper())


def contains_any_upper(c: Column | str, keywords: Iterable[str]) -> Column:
    """True when the upper-cased text contains any keyword; accents count; NULL stays NULL."""
    up = F.upper(col(c))
    return reduce(lambda a, b: a | b, [up.contains(k) for k in keywords])


def threshold_flag(cols: Sequence[Column | str], minimum: int = 1) -> Column:
    """1 when the columns add up to at least `minimum`, else 0; any NULL gives 0."""
    total = reduce(add, [col(c) for c in cols])
    return F.when(total >= minimum, F.lit(1)).otherwise(F.lit(0))


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col(c), F.lit(0))


def value_map(c: Column | str, mapping: Sequence[tuple[str, str]], default: str) -> Column:
    """Exact, case-sensitive mapping of strings to labels; other values and NULL get `default`."""
    expr = None
    for key, label in mapping:
        cond = col(c) == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def materiality(total: Column | str, minimum: int = 10, scale: int = 1) -> Column:
    """Totals below `minimum` (negatives included) become 0, then the value is scaled."""
    t = col(total)
    kept = F.when(t < minimum, F.lit(0)).otherwise(t)
    return kept * F.lit(scale) if scale != 1 else kept


def cap_floor(x: Column | str, cap: float, round_down: bool) -> Column:
    """Upper cap; below it, optionally round down to a whole number. Result is double."""
    v = col(x)
    below = F.floor(v).cast("double") if round_down else v.cast("double")
    return F.when(v > cap, F.lit(float(cap))).otherwise(below)


def clamp(x: Column | str, lo: float, hi: float) -> Column:
    """Two-sided clamp that keeps NULL (unlike least/greatest, which skip it)."""
    v = col(x)
    return (
        F.when(v <= lo, F.lit(float(lo)))
        .when(v >= hi, F.lit(float(hi)))
        .otherwise(v.cast("double"))
    )


def share_within_unit(num: Column | str, den: Column | str) -> Column:
    """num / den clipped to 0..1, and 0 for a zero denominator."""
    n, d = col(num), col(den)
    r = n.cast("double") / d.cast("double")
    return (
        F.when(d == 0, F.lit(0.0))
        .when((r <= 1) & (r > 0), r)
        .when(r > 1, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )


def share_capped(num: Column | str, den: Column | str) -> Column:
    """num / den capped at 1 with no lower bound, and 0 for a zero denominator."""
    n, d = col(num), col(den)
    r = n.cast("double") / d.cast("double")
    return F.when(d == 0, F.lit(0.0)).when(r <= 1, r).otherwise(F.lit(1.0))


def weighted_sum(terms: Sequence[tuple[Column | str, float]]) -> Column:
    """Left-to-right sum of column * weight, in the order given."""
    return reduce(add, [col(c) * F.lit(w) for c, w in terms])


def sum_of(cols: Sequence[Column | str]) -> Column:
    return reduce(add, [col(c) for c in cols])


def bucket_by_thresholds(x: Column | str, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed ranges: x <= cuts[0] gets labels[0], ...; anything else the last label."""
    assert len(labels) == len(cuts) + 1
    v = col(x)
    expr = F.when(v <= cuts[0], F.lit(labels[0]))
    for cut, label in zip(cuts[1:], labels[1:-1]):
        expr = expr.when(v <= cut, F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))

"""Column builders shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; lookups become literal ``CASE``/``IN`` tests that Catalyst
folds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import config


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(condition: Column) -> Column:
    """0/1 integer of a condition; a null condition gives 0."""
    return F.coalesce(condition.cast("int"), F.lit(0))


def lookup(c, mapping: dict, default) -> Column:
    """Exact, case-sensitive dictionary encoding with a default."""
    c = col_(c)
    expr = None
    for value in sorted(set(mapping.values())):
        keys = [k for k, v in mapping.items() if v == value]
        expr = (F.when(c.isin(keys), F.lit(value)) if expr is None else expr.when(c.isin(keys), F.lit(value)))
    return expr.otherwise(F.lit(default))


def country_tier(c) -> Column:
    """Payment-region tier of a country code: 2, 1 or 0 (null and unknown)."""
    c = col_(c)
    return (
        F.when(c.isin(config.COUNTRY_TIER_2), F.lit(2))
        .when(c.isin(config.COUNTRY_TIER_1), F.lit(1))
        .otherwise(F.lit(0))
    )


def resolution_rank(c) -> Column:
    return lookup(c, config.RESOLUTION_RANK, 0).cast("int")


def plan_tier(c) -> Column:
    return lookup(c, config.PLAN_TIER, config.PLAN_TIER_DEFAULT).cast("int")


def team_size(c) -> Column:
    return lookup(c, config.TEAM_SIZE, config.TEAM_SIZE_DEFAULT).cast("int")


def text_true(c) -> Column:
    """1 when the text, lower-cased, is 'true'; '1', 'yes' and null give 0."""
    return flag(F.lower(col_(c).cast("string")) == F.lit("true"))


def zero_if_missing(c) -> Column:
    """The number, or 0 when it is null or NaN."""
    c = col_(c)
    return F.coalesce(F.nanvl(c, F.lit(None).cast("double")), F.lit(0.0))


def null_if_nan(c) -> Column:
    c = col_(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def safe_ratio(num, den) -> Column:
    """num / max(den, 1)."""
    return col_(num).cast("double") / F.greatest(col_(den).cast("double"), F.lit(1.0))


def strip_lower(c) -> Column:
    """Lower-case text without leading or trailing white space; '' for null."""
    return F.coalesce(F.lower(F.regexp_replace(col_(c), r"^\s+|\s+$", "")), F.lit(""))


def round_half_even(c, digits: int = 0) -> Column:
    return F.bround(col_(c), digits)


def fixed_text(c, digits: int) -> Column:
    """The number with a fixed count of decimals, rounded half to even on the
    exact binary value (as Python's format does), without grouping."""
    pattern = "0" if digits == 0 else "0." + "0" * digits
    return F.call_function("format_number", col_(c), F.lit(pattern))


def percent_text(c) -> Column:
    """Whole percent of a rate, e.g. 0.37 -> '37%'."""
    return F.concat(fixed_text(col_(c) * F.lit(100.0), 0), F.lit("%"))


def integer_text(c) -> Column:
    """The integer part of a number as text."""
    return col_(c).cast("long").cast("string")

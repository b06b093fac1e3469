"""Column expressions shared by the operators (all built-in, JVM-side).

Divisions use ``try_divide`` so that a zero denominator gives null: the session
runs in ANSI mode, where ``/ 0`` raises, and a NaN score would compare as
greater than every threshold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from payrisk.schemas import DELAY_MAX, DELAY_MIN, HORIZON_MAX, HORIZON_MIN


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den in double; null when den is 0 or either side is null."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))


def yyyymmdd(date: str | Column) -> Column:
    """A date as the integer yyyymmdd."""
    d = col_(date)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def age_at(due_date: str | Column, birth_date_int: str | Column) -> Column:
    """Completed years at the due date from a yyyymmdd birth number.

    (due yyyymmdd - birth) / 10000, truncated toward zero; impossible birth
    numbers go through the same formula uncorrected. The quotient of two exact
    integers is never within rounding distance of the next integer, so the
    double division truncates exactly.
    """
    diff = yyyymmdd(due_date).cast("long") - col_(birth_date_int)
    return (diff / F.lit(10000)).cast("int")


def is_outlier(delay_days: str | Column) -> Column:
    """True outside [-90, 365], false inside, null for a null delay."""
    d = col_(delay_days)
    return (d < DELAY_MIN) | (d > DELAY_MAX)


def clean_amount(amount: str | Column) -> Column:
    """Zero or negative amounts carry no information and become null."""
    a = col_(amount)
    return F.when(a > 0, a)


def risk_horizon() -> Column:
    """Days within which a debt counts against a story: its duration, within bounds."""
    return F.least(F.greatest(F.col("story_duration_days"), F.lit(HORIZON_MIN)), F.lit(HORIZON_MAX))


def count_if(cond: Column) -> Column:
    """Rows where cond is true (0 when none), as bigint."""
    return F.count(F.when(cond, F.lit(1)))


def sum_if_or_null(cond: Column) -> Column:
    """Rows where cond is true, or null when there are none."""
    return F.sum(F.when(cond, F.lit(1).cast("long")))

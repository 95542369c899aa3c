"""Scalar column expressions. All are native Spark expressions (no Python UDFs)."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_DECIMAL = "decimal(20,0)"


def ntz(value: date | datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal (wall-clock time without zone)."""
    if isinstance(value, datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = value
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def shift_minutes(ts: Column, minutes: int) -> Column:
    """Add a fixed number of minutes, e.g. UTC to India Standard Time (330)."""
    return ts + F.expr(f"INTERVAL {int(minutes)} MINUTES")


def month_start(ts: Column) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(ts), "month")


def month_label(ts: Column) -> Column:
    """'yyyy-MM' month text."""
    return F.date_format(ts, "yyyy-MM")


def digits_to_int(text: Column) -> Column:
    """Integer value of text made only of ASCII digits; anything else is NULL."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))


def contains_any(text: Column, patterns: Iterable[str]) -> Column:
    """SQL LIKE '%p%' for any pattern; '_' matches any one character."""
    out = None
    for p in patterns:
        term = text.like(f"%{p}%")
        out = term if out is None else (out | term)
    return out


def first_match(rules: Iterable[tuple[Column, str | Column]], default: str | Column) -> Column:
    """Fold ordered (condition, result) rules: the first true condition wins."""
    rules = list(rules)
    expr = F.when(rules[0][0], rules[0][1])
    for cond, value in rules[1:]:
        expr = expr.when(cond, value)
    return expr.otherwise(default)


def safe_percent(n: Column, d: Column, places: int = 2) -> Column:
    """100 * n / d rounded half-up as a double; NULL when d is 0 or NULL."""
    ratio = (n.cast(COUNT_DECIMAL) * F.lit(100)) / d.cast(COUNT_DECIMAL)
    return F.when(d != 0, F.round(ratio, places)).cast("double")


def safe_ratio(n: Column, d: Column, places: int = 2) -> Column:
    """n / d rounded half-up as a double; NULL when d is 0 or NULL."""
    ratio = n.cast(COUNT_DECIMAL) / d.cast(COUNT_DECIMAL)
    return F.when(d != 0, F.round(ratio, places)).cast("double")


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """Mean from a sum in hundredths and a count, rounded half-up once, as a double.

    The operand types leave the quotient 15 decimals, so that it is not rounded before.
    """
    mean = total.cast("decimal(20,2)") / count.cast("decimal(12,0)")
    return F.when(count > 0, F.round(mean, places)).cast("double")


def convert_currency(amount: Column, rate: Column) -> Column:
    """Amount times the conversion rate, rounded half-up to cents."""
    return F.round(amount * rate, 2).cast("decimal(18,2)")


def net_of_refund(amount: Column, refund_flag: Column, refund_amount: Column) -> Column:
    """Amount less the refund when the refund flag is set."""
    return F.when(refund_flag, amount - refund_amount).otherwise(amount).cast("decimal(18,2)")


def days_between(start: Column, end: Column) -> Column:
    """Calendar days from start to end; negative when end is earlier."""
    return F.datediff(F.to_date(end), F.to_date(start))


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (NULL counts as false)."""
    return F.when(cond, 1).otherwise(0)

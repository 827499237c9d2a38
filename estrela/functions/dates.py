"""Date parsing, calendar attributes and the policy expiry rule as Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.functions.text import na_to_null

# Day/month/four-digit year, day and month with or without a leading zero.
DATE_FORMAT = "d/M/yyyy"
DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"

# Weekday abbreviations in Portuguese, Monday first.
WEEKDAY_NAMES = ("seg", "ter", "qua", "qui", "sex", "sab", "dom")

# Month names in Portuguese, January first.
MONTH_NAMES = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto",
    "Setembro", "Outubro", "Novembro", "Dezembro",
)


def parse_date(c: Column, fmt: str = DATE_FORMAT, pattern: str = DATE_TEXT) -> Column:
    """Parse day/month/year text; null for null, NA tokens and text that is not a real day.

    The shape check rejects surrounding whitespace and longer years; the strict
    parser rejects days such as 31/02.
    """
    text = na_to_null(c)
    return F.when(text.rlike(pattern), F.try_to_date(text, fmt))


def invalid_date(c: Column, fmt: str = DATE_FORMAT, pattern: str = DATE_TEXT) -> Column:
    """True when the text is present (not null, not an NA token) but is not a valid day."""
    return na_to_null(c).isNotNull() & parse_date(c, fmt, pattern).isNull()


def with_parsed_date(df: DataFrame, src: str, out: str, invalid_out: str | None = None) -> DataFrame:
    """Add the parsed date of ``src`` as ``out`` (and optionally its invalid flag).

    The parse runs in a projection of its own, so later expressions that use the
    date several times (key, parts, validity) share one parse per row instead of
    repeating it inside each conditional.
    """
    text = f"_{out}_text"
    staged = df.withColumn(text, na_to_null(F.col(src)))
    staged = staged.withColumn(out, F.when(F.col(text).rlike(DATE_TEXT), F.try_to_date(F.col(text), DATE_FORMAT)))
    if invalid_out:
        staged = staged.withColumn(invalid_out, F.col(text).isNotNull() & F.col(out).isNull())
    return staged.drop(text)


def date_key(d: Column) -> Column:
    """The ``yyyyMMdd`` integer key shared by the calendar and the facts."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(d: Column) -> dict[str, Column]:
    """Year, month and day of month."""
    return {"ano": F.year(d), "mes": F.month(d), "dia": F.dayofmonth(d)}


def weekday_name(d: Column, names: tuple[str, ...] = WEEKDAY_NAMES) -> Column:
    """Weekday name, Monday first (``weekday`` counts Monday as 0)."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.weekday(d) + 1)


def month_name(d: Column, names: tuple[str, ...] = MONTH_NAMES) -> Column:
    """Month name, January first."""
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.month(d))


def date_attributes(df: DataFrame, col: str, key: str = "id_calendario") -> DataFrame:
    """Add the calendar attributes of the date column ``col``."""
    d = F.col(col)
    return df.withColumns({
        **date_parts(d),
        "nome_dia_semana": weekday_name(d),
        "nome_mes": month_name(d),
        key: date_key(d),
    })


def date_spine(spark, start: dt.date, end: dt.date, name: str = "data") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias(name)
    )


def as_of_literal(as_of: dt.datetime) -> Column:
    """The run instant as a time-zone-free timestamp literal."""
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def expiry_flag(end_date: Column, as_of: dt.datetime) -> Column:
    """1 when the end date, taken at midnight, is before ``as_of``; else 0 (null gives 0).

    End dates are midnight, so a policy ending on the ``as_of`` day has already
    expired at any later instant of that day.
    """
    return F.when(end_date.cast("timestamp_ntz") < as_of_literal(as_of), 1).otherwise(0)


def in_force_flag(end_date: Column, as_of: dt.datetime) -> Column:
    """1 when the end date, taken at midnight, is at or after ``as_of``; else 0."""
    return F.when(end_date.cast("timestamp_ntz") >= as_of_literal(as_of), 1).otherwise(0)


def stamp_load_date(df: DataFrame, as_of: dt.datetime, name: str = "data_criacao") -> DataFrame:
    """Add the load date (the ``as_of`` day) to every row."""
    return df.withColumn(name, F.lit(as_of.date()))

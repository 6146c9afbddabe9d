"""Calendar-month keys: period text ``YYYY-MM``, object keys and their inverse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so months compare as one integer."""
    return year.cast("int") * F.lit(12) + month.cast("int")


def period_text(year: Column, month: Column) -> Column:
    """``YYYY-MM`` with a four-digit year and two-digit month."""
    return F.format_string("%04d-%02d", year.cast("int"), month.cast("int"))


def object_key(year: Column, month: Column, suffix: str = ".csv") -> Column:
    """Key of a month in the raw zone: the period followed by ``suffix``."""
    return F.concat(period_text(year, month), F.lit(suffix))


def period_year(period: Column) -> Column:
    return F.split_part(period, F.lit("-"), F.lit(1)).cast("int")


def period_month(period: Column) -> Column:
    return F.split_part(period, F.lit("-"), F.lit(2)).cast("int")


def folder_period(path: Column) -> Column:
    """The ``YYYY-MM`` segment of a raw-zone path or the month of an object key, NULL when there is neither."""
    found = F.regexp_extract(path, r"(?:^|/)(\d{4}-\d{2})(?:/|$)", 1)
    key = F.regexp_extract(path, r"^(\d{4}-\d{2})\.csv$", 1)
    return F.coalesce(F.nullif(found, F.lit("")), F.nullif(key, F.lit("")))

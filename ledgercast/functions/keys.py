"""Series keys, landing keys and calendar features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def encode_family(family: Column) -> Column:
    """Storage-safe family key: every space and '/' becomes '_'."""
    return F.translate(family, " /", "__")


def encode_store(store_nbr: Column) -> Column:
    """``store_`` plus the store number padded to at least two digits."""
    return F.format_string("store_%02d", store_nbr.cast("long"))


def store_key(store_nbr: Column) -> Column:
    """Raw store series key: the number as decimal text."""
    return store_nbr.cast("long").cast("string")


def landing_key_parts(key: Column) -> dict[str, Column]:
    """Parse ``raw/daily/YYYY/MM/DD/<dataset>.csv`` into upload date and dataset.

    The date is null unless there are at least six parts, the first two are
    exactly ``raw`` and ``daily``, and parts three to five are digit strings
    forming a real calendar date.  The dataset is part six without a final
    ``.csv``, and null whenever the date is.
    """
    parts = F.split(key, "/")
    y, m, d = parts.getItem(2), parts.getItem(3), parts.getItem(4)
    # Any number of leading zeros is fine; what is left must fit a year, a month and a day.
    digits = y.rlike("^0*[0-9]{1,4}$") & m.rlike("^0*[0-9]{1,2}$") & d.rlike("^0*[0-9]{1,2}$")
    shaped = (F.size(parts) >= 6) & (parts.getItem(0) == "raw") & (parts.getItem(1) == "daily") & digits
    padded = lambda part, width: F.lpad(F.ltrim(part, F.lit("0")), width, "0")
    text = F.concat_ws("-", padded(y, 4), padded(m, 2), padded(d, 2))
    date = F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))
    dataset = F.when(date.isNotNull(), F.regexp_replace(parts.getItem(5), r"\.csv$", ""))
    return {"upload_date": date, "dataset": dataset}


def calendar_columns(date: Column) -> dict[str, Column]:
    """Month, day of month and weekday counted from Monday as 0."""
    return {"month": F.month(date), "day": F.dayofmonth(date), "weekday": F.weekday(date)}

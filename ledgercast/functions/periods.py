"""Half-month periods ("biweeks") as column expressions.

A period is days 1-15 or 16 to month end, 24 a year.  Period ``n`` of a year
is ``2 * (month - 1) + 1`` for the first half and ``+ 2`` for the second.
``period_idx = 24 * year + n - 1`` orders periods across years, so the
period before index ``i`` is simply ``i - 1``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgercast.config import CUTOFF_DATE, ENRICHED_PREFIX

PERIOD_COLUMNS = ("year", "period_num", "period_start", "period_end", "period_idx")


def _live(date: Column, cutoff: dt.date | None) -> Column:
    if cutoff is None:
        return date.isNotNull()
    return date >= F.lit(cutoff)


def period_columns(date: Column, cutoff: dt.date | None = CUTOFF_DATE) -> dict[str, Column]:
    """Year, period number, start, end and running index of ``date``.

    Dates before ``cutoff`` get nulls in every column (pass ``None`` to
    assign periods to every date).
    """
    live = _live(date, cutoff)
    first_half = F.dayofmonth(date) <= 15
    month_start = F.trunc(date, "month")
    num = 2 * (F.month(date) - 1) + F.when(first_half, 1).otherwise(2)
    return {
        "year": F.when(live, F.year(date)),
        "period_num": F.when(live, num),
        "period_start": F.when(live, F.when(first_half, month_start).otherwise(F.date_add(month_start, 15))),
        "period_end": F.when(live, F.when(first_half, F.date_add(month_start, 14)).otherwise(F.last_day(date))),
        "period_idx": F.when(live, 24 * F.year(date) + num - 1),
    }


def period_idx(date: Column, cutoff: dt.date | None = CUTOFF_DATE) -> Column:
    return period_columns(date, cutoff)["period_idx"]


def idx_year(idx: Column) -> Column:
    return F.floor(idx / 24).cast("int")


def idx_period_num(idx: Column) -> Column:
    return (F.pmod(idx, F.lit(24)) + 1).cast("int")


def idx_start(idx: Column) -> Column:
    """First day of the period with running index ``idx``."""
    num = idx_period_num(idx)
    month = F.floor((num - 1) / 2).cast("int") + 1
    first = F.make_date(idx_year(idx), month, F.lit(1))
    return F.when(num % 2 == 1, first).otherwise(F.date_add(first, 15))


def idx_end(idx: Column) -> Column:
    """Last day of the period with running index ``idx``."""
    num = idx_period_num(idx)
    start = idx_start(idx)
    return F.when(num % 2 == 1, F.date_add(start, 14)).otherwise(F.last_day(start))


def period_label(year: Column, num: Column) -> Column:
    """Period id such as ``2017-BW-13`` (number unpadded)."""
    return F.concat(year.cast("string"), F.lit("-BW-"), num.cast("string"))


def idx_label(idx: Column) -> Column:
    return period_label(idx_year(idx), idx_period_num(idx))


def label_idx(label: Column) -> Column:
    """Running index of a ``YYYY-BW-n`` label; null for other text."""
    m = F.regexp_extract(label, r"^([0-9]{4})-BW-([0-9]{1,2})$", 0)
    y = F.regexp_extract(label, r"^([0-9]{4})-BW-([0-9]{1,2})$", 1)
    n = F.regexp_extract(label, r"^([0-9]{4})-BW-([0-9]{1,2})$", 2)
    return F.when(m != "", y.cast("int") * 24 + n.cast("int") - 1)


def period_payload(year: Column, num: Column, start: Column, end: Column) -> Column:
    """The period message: a JSON object whose values are all strings."""
    return F.to_json(
        F.struct(
            F.date_format(start, "yyyy-MM-dd").alias("date"),
            year.cast("string").alias("year"),
            num.cast("string").alias("biweek_num"),
            F.date_format(start, "yyyy-MM-dd").alias("biweek_start"),
            F.date_format(end, "yyyy-MM-dd").alias("biweek_end"),
        )
    )


def period_prefix(year: Column, num: Column, base: str = ENRICHED_PREFIX) -> Column:
    """Storage prefix of a period's stage output, e.g. ``<base>2017/BW-13/``."""
    return F.concat(F.lit(base), year.cast("string"), F.lit("/BW-"), num.cast("string"), F.lit("/"))


def days_in_period(start: Column, end: Column) -> Column:
    return F.datediff(end, start) + 1

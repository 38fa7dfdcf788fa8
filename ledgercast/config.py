"""Fixed business parameters of the forecasting pipeline.

Every value here is a default; the jobs take them as arguments so another
chain (other dates, families or stores) can override them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# First day of the live range: history is everything before it.
CUTOFF_DATE = dt.date(2017, 7, 1)

# Oil price threshold that splits the low and high price regimes.
OIL_PRICE_CUTOFF = 71.5

# Only oil prices before this day feed the regime medians.
OIL_REFERENCE_DATE = dt.date(2017, 8, 15)

# Shift added before the Box-Cox power transform, kept on inversion.
BOXCOX_SHIFT = 0.01

# Holiday types with a fixed indicator column, in column order.
HOLIDAY_TYPES = (
    "Additional",
    "Bridge",
    "Event",
    "Holiday",
    "Transfer",
    "TransferredHoliday",
    "Work Day",
)

# Store types with a fixed indicator column, in column order.
STORE_TYPES = ("A", "B", "C", "D", "E")

# The four daily datasets that must land for every day of a period.
DAILY_DATASETS = ("holidays_events", "oil", "train", "transactions")

# Regressors a series model may use, in the order they enter it.
CANDIDATE_REGRESSORS = ("hmv", "exists_promotion", "exists_transaction")

# Trailing window of the holiday effect baseline, in dates with rows.
MOVING_AVERAGE_ROWS = 15

# Storage prefix of a period's enriched table.
ENRICHED_PREFIX = "processed/sarimax-subprime/biweekly/"


def _indicator_name(prefix: str, value: str) -> str:
    return prefix + value.lower().replace(" ", "_")


HOLIDAY_TYPE_COLUMNS = tuple(_indicator_name("holiday_type_", t) for t in HOLIDAY_TYPES)
STORE_TYPE_COLUMNS = tuple(_indicator_name("store_type_", t) for t in STORE_TYPES)


@dataclass(frozen=True)
class Lookback:
    """Per-series start dates: a series keeps only rows strictly after its start.

    The dates are fixed, not rolling.  Unlisted families and stores use
    ``default``.
    """

    default: dt.date = dt.date(2015, 8, 15)
    families: dict = field(
        default_factory=lambda: {
            "BOOKS AND PRESS": dt.date(2017, 2, 15),
            "FLOWERS": dt.date(2016, 8, 15),
            "FISHMONGER": dt.date(2016, 8, 15),
            "SEASONAL/PARTY": dt.date(2016, 2, 15),
        }
    )
    stores: dict = field(
        default_factory=lambda: {
            3: dt.date(2017, 5, 15),
            5: dt.date(2016, 8, 15),
        }
    )


DEFAULT_LOOKBACK = Lookback()

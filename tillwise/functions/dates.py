"""Strict parsing of the sale-time text ``M/d/yyyy H:mm``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month, day and hour of one or two digits, a four-digit year and two-digit
# minutes, separated by '/', one space and ':', with nothing around them.
SALE_TIME_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"


def parse_sale_time(text: Column | str) -> Column:
    """The zone-less time of a sale-time text, or null when it is not valid.

    The text must match the pattern exactly, name a real calendar date and
    have hour 0-23 and minute 0-59; ``try_make_timestamp_ntz`` rejects the
    impossible dates and times. The parts are cut out with plain string
    functions (no regex split) and the time is built without a time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    cut = F.substring_index
    month = cut(c, "/", 1)
    day = cut(cut(c, "/", 2), "/", -1)
    year = cut(cut(c, " ", 1), "/", -1)
    hour = cut(cut(c, " ", -1), ":", 1)
    minute = cut(c, ":", -1)
    made = F.call_function(
        "try_make_timestamp_ntz", *[p.try_cast("int") for p in (year, month, day, hour, minute)],
        F.lit(0))
    return F.when(c.rlike(SALE_TIME_PATTERN), made)

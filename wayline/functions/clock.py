"""Clock and timestamp expressions.

All timestamps are ``timestamp_ntz``: trip and flight times carry no zone,
so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayline.functions.text import integer_or_null

# yyyy-MM-dd HH:mm:ss exactly.
SECOND_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# yyyy-MM-dd HH:mm:ss with an optional fraction of 1 to 6 digits.
FRACTION_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def minute_of_day(hhmm: Column) -> Column:
    """``hhmm`` clock text to minutes after midnight: (v div 100) * 60 + v mod 100.

    Division truncates toward zero and nothing wraps, so ``2400`` gives 1440.
    Text that is not an optional minus and digits gives NULL.
    """
    v = integer_or_null(hhmm)
    rem = v % 100
    return (((v - rem) / 100).cast("int") * 60 + rem).cast("int")


def whole_second_time(text: Column) -> Column:
    """The first 19 characters of ``text`` read as yyyy-MM-dd HH:mm:ss.

    Any fraction after the seconds is dropped, not rounded.  Missing text or
    an invalid calendar time gives NULL.
    """
    head = F.substring(text, 1, 19)
    return F.when(head.rlike(SECOND_TEXT), head.try_cast("timestamp_ntz"))


def precise_time(text: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss with an optional 1-6 digit fraction, to the microsecond."""
    return F.when(text.rlike(FRACTION_TEXT), text.try_cast("timestamp_ntz"))


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to a ``timestamp_ntz``.

    Built from the calendar fields so that no session time zone is applied
    (a zone-aware difference would shift across daylight-saving changes).
    """
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86400
        + F.hour(ts) * 3600
        + F.minute(ts) * 60
        + F.second(ts)
    )

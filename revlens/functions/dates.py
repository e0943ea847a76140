"""Column expressions that read date and date-time text without ever failing a job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date text is a leading yyyy-MM-dd, optionally followed by a space or T and a time
# (hours and minutes, then anything such as seconds, fractions or a zone).
LEADING_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}.*)?$"
# A check-in item is exactly a local date-time yyyy-MM-dd HH:mm:ss.
LOCAL_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_date(text: Column | str) -> Column:
    """Calendar date named by the text's leading yyyy-MM-dd; null for anything else.

    ``2016-03-09 12:34:56`` and ``2016-03-09`` give 2016-03-09; ``n/a``, empty text and
    impossible dates such as ``2016-13-40`` give null instead of an error.
    """
    text = _col(text)
    return F.when(text.rlike(LEADING_DATE),
                  F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))


def local_datetime(text: Column | str) -> Column:
    """Wall-clock ``timestamp_ntz`` of an exact ``yyyy-MM-dd HH:mm:ss`` text, else null.

    No time zone is involved, so daylight-saving gaps cannot move a value.
    """
    text = _col(text)
    return F.when(text.rlike(LOCAL_DATETIME), text.try_cast("timestamp_ntz"))

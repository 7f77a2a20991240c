"""Date expressions that tolerate invalid input and do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?\z"
)
_SECONDS_PER_DAY = 86_400


def parse_iso_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time as a date. Return null for other formats and invalid dates."""
    return F.regexp_extract(text, _ISO_DATE_PATTERN, 1).try_cast("date")


def utc_month(timestamp: Column) -> Column:
    """Truncate a timestamp to the first day of its UTC month."""
    epoch_days = F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return F.trunc(F.date_from_unix_date(epoch_days), "month")

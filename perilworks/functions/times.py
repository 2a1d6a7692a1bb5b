"""Duration and date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilworks.functions.columns import ColumnOrName, column
from perilworks.functions.text import matches_fully

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE

PERIOD_PATTERN = "[0-9]{4}(0[1-9]|1[0-2])"
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: int) -> Column:
    """Return the unrounded time from ``start`` to ``end`` in units of SECOND, MINUTE or HOUR."""
    return (F.unix_micros(end) - F.unix_micros(start)) / float(unit)


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp ending in 'Z' or a UTC offset; return null for other input."""
    return F.when(
        matches_fully(text, _ISO_TIMESTAMP_PATTERN), column(text).try_cast("timestamp")
    )


def period_end(period: ColumnOrName) -> Column:
    """Return the last day of a yyyyMM period, or null if the period is invalid."""
    return F.when(
        matches_fully(period, PERIOD_PATTERN),
        F.last_day(F.try_to_date(period, "yyyyMM")),
    )

"""UTC time handling that is independent of the session and system time zones.

Messages carry timestamps as UTC strings without a zone. Spark's `to_timestamp`, `to_date` and
`date_format` would use the session time zone for them, so these helpers avoid that setting.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from tremorlake.functions.columns import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

# Spark's cast also accepts bare dates, padding and zone suffixes, which messages never use.
_ISO_TIMESTAMP_PATTERN = r"^\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?+\z"
# Epoch milliseconds of the first and last instant of the years 1 to 9999.
_EPOCH_MILLIS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def whole_seconds(duration: timedelta) -> int:
    """Return a duration in seconds, rounded down."""
    return duration // timedelta(seconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{whole_seconds(duration)} seconds"


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a timestamp string is null or empty, as opposed to present but malformed."""
    text = as_column(text)
    return text.isNull() | (text == "")


def parse_timestamp_ntz(text: ColumnOrName) -> Column:
    """Parse `YYYY-MM-DDTHH:MM:SS[.f]` as a timestamp without time zone; null if invalid."""
    text = as_column(text)
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(text: ColumnOrName) -> Column:
    """Parse the date from a timestamp string; null if invalid."""
    return parse_timestamp_ntz(text).cast("date")


def parse_instant(text: ColumnOrName) -> Column:
    """Parse a timestamp string as a UTC instant; null if invalid."""
    text = as_column(text)
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def millis_to_instant(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to an instant; null outside the years 1 to 9999."""
    millis = as_column(millis)
    return when(millis.between(*_EPOCH_MILLIS_RANGE), timestamp_millis(millis))


def shift_instant(instant: ColumnOrName, duration: timedelta) -> Column:
    """Shift an instant by an exact duration. Adding an interval would use local wall-clock time."""
    micros = duration // timedelta(microseconds=1)
    return timestamp_micros(unix_micros(as_column(instant)) + micros)


def period_number(instant: ColumnOrName, seconds: int) -> Column:
    """Return the index, from the epoch, of the `seconds`-long period containing the instant."""
    return floor(unix_seconds(as_column(instant)) / seconds)


def period_start(instant: ColumnOrName, seconds: int) -> Column:
    """Round an instant down to a multiple of `seconds` since the epoch."""
    return timestamp_seconds(period_number(instant, seconds) * seconds)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of an instant."""
    return date_from_unix_date(period_number(instant, SECONDS_PER_DAY).cast("int"))


def format_instant(instant: ColumnOrName) -> Column:
    """Format an instant as UTC `YYYY-MM-DDTHH:MM:SS.ffffff`, omitting a zero fraction."""
    micros = unix_micros(as_column(instant))
    fraction = pmod(micros, lit(1_000_000))
    utc_ntz = timestamp_add(
        "MICROSECOND", micros - fraction, expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return concat(
        replace(utc_ntz.cast("string"), lit(" "), lit("T")),
        when(fraction == 0, "").otherwise(concat(lit("."), lpad(fraction, 6, "0"))),
    )

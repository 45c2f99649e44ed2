"""Column expressions that turn landed text into typed values.

Every function here returns a Spark ``Column`` built from built-in
functions only, so typing stays inside whole-stage code generation and
never leaves the JVM.  The results do not depend on the session time zone:
reading times are taken as UTC wall-clock text and calendar days are
computed from epoch arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO local date-time: a date, then optionally a space or 'T' and
# hours:minutes with optional seconds and fraction.  Groups: year, month,
# day, hour, minute, second, fraction.
ISO_LOCAL_DATETIME = (
    r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?\z"
)

# Not-a-number spelled in any case.
NAN_TEXT = r"^\s*[nN][aA][nN]\s*$"

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _digits(text: Column, pos: int, length: int) -> Column:
    return F.substring(text, pos, length).try_cast("int")


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse ISO local date-time text as a UTC instant.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm``, ``yyyy-MM-dd HH:mm:ss`` and
    a fractional second, with a space or ``T`` between date and time.  Text
    that does not have this shape or names no real calendar instant
    (``2025-02-30``, hour 24, second 60) gives NULL, as does NULL or empty
    text.  Fractions beyond microseconds are truncated.

    One regular-expression test validates the shape; the fields then sit at
    fixed positions and are cut out with ``substring``.
    """
    text = _as_col(text)
    n = F.length(text)
    hour = F.when(n >= 16, _digits(text, 12, 2)).otherwise(F.lit(0))
    minute = F.when(n >= 16, _digits(text, 15, 2)).otherwise(F.lit(0))
    second = F.when(n >= 19, _digits(text, 18, 2)).otherwise(F.lit(0))
    fraction = F.when(n >= 21, F.rpad(F.substring(text, 21, 6), 6, "0")).otherwise(F.lit("000000"))
    secs = F.concat_ws(".", second.cast("string"), fraction).try_cast("decimal(8,6)")
    made = F.try_make_timestamp(
        _digits(text, 1, 4), _digits(text, 6, 2), _digits(text, 9, 2), hour, minute, secs, F.lit("UTC")
    )
    return F.when(text.rlike(ISO_LOCAL_DATETIME) & (second < 60), made)


# Characters a decimal or scientific number (with white space) can contain.
NUMBER_CHARS = "0123456789+-.eE \t\n\r\f\u000b"


def parse_number(text: Column | str) -> Column:
    """Parse measure text as a double.

    Decimal and scientific numbers (with sign and surrounding white space)
    become their value, ``NaN`` in any case becomes NaN, and everything else
    (``n/a``, ``1,5``, ``-``, ``Infinity``, ``1d``, hex, error dumps, empty
    text) becomes NULL.  Text made only of number characters is handed to
    Spark's cast, which trims white space and rejects malformed numbers; the
    character check keeps out the extra spellings the cast would accept.
    """
    text = _as_col(text)
    only_number_chars = F.translate(text, NUMBER_CHARS, "") == ""
    return (
        F.when(only_number_chars, text.try_cast("double"))
        .when(text.rlike(NAN_TEXT), F.lit(float("nan")))
        .otherwise(F.lit(None).cast("double"))
    )


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch of a timestamp; zone independent."""
    return F.unix_micros(_as_col(ts))


def floor_div(value: Column, unit: int) -> Column:
    """Whole number of units at or below ``value``, exact for any long."""
    return F.call_function("div", value - F.pmod(value, F.lit(unit)), F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        floor_div(epoch_micros(ts), MICROS_PER_SECOND * SECONDS_PER_DAY).cast("int")
    )


def utc_truncate(ts: Column | str, seconds: int) -> Column:
    """Truncate an instant to a whole multiple of ``seconds`` since the epoch.

    With 3600 this is the start of the UTC clock hour.
    """
    unit = seconds * MICROS_PER_SECOND
    micros = epoch_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit)))


def local_date(ts: Column | str, zone: Column | str) -> Column:
    """Calendar date of an instant in a named time zone (daylight saving
    included), whatever the session time zone."""
    # from_utc_timestamp shifts the instant by the zone's offset at that
    # instant; reading the shifted value's UTC day gives the local day.
    return utc_date(F.from_utc_timestamp(_as_col(ts), _as_col(zone)))


def month_start(day: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_as_col(day), "month")

"""Column functions that turn feed text into typed values.

Every function here maps Columns to Columns with built-in Spark expressions, so
they run inside whole-stage codegen and behave the same with ANSI mode on or
off: nothing raises on junk input, it yields null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Text that is an optional sign and digits, optionally a dot and more digits,
# with outer spaces allowed. Group 1 is the whole part that becomes the integer.
LENIENT_INTEGER = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
# Strict integer text: optional sign and digits only.
STRICT_INTEGER = r"^[+-]?\d+$"
# Unicode whitespace at either end of a text, tabs and no-break spaces included.
OUTER_UNICODE_SPACE = r"(?U)^\s+|\s+$"

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_long(c) -> Column:
    """Whole part of integer-like text as a long; anything else is null.

    ``"12"`` and ``" 12.7 "`` give 12; ``".5"``, ``"1e2"``, ``"1,234"`` and ``"-"`` give null.
    """
    c = _col(c)
    whole = F.regexp_extract(c, LENIENT_INTEGER, 1)
    return F.when(c.rlike(LENIENT_INTEGER), whole.try_cast("long"))


def strict_long(c) -> Column:
    """Long from text made only of an optional sign and digits; else null."""
    c = _col(c)
    return F.when(c.rlike(STRICT_INTEGER), c.try_cast("long"))


def to_decimal(c, scale: int) -> Column:
    """Number text as decimal(10, scale), rounded half up; junk or overflow is null."""
    return _col(c).try_cast(DecimalType(10, scale))


def scoreboard_part(c, index: int) -> Column:
    """Part ``index`` of a ``runs-wickets`` scoreboard as a long.

    ``"187-4"`` gives 187 and 4, ``"187"`` gives 187 and null, and
    ``"250-10 & 31-1"`` gives 250 and null, because the second part is not a number.
    """
    return lenient_long(F.get(F.split(_col(c), "-"), F.lit(index)))


def overs_to_balls(c) -> Column:
    """Base-six overs text (``12.3`` is 12 overs and 3 balls) as a ball count.

    Null for text that is not a plain non-negative number or whose ball digit is above 5.
    """
    c = _col(c)
    pattern = r"^\s*(\d+)(?:\.(\d))?\s*$"
    overs = F.regexp_extract(c, pattern, 1).try_cast("long")
    ball_text = F.regexp_extract(c, pattern, 2)
    balls = F.when(ball_text == "", F.lit(0)).otherwise(ball_text.try_cast("long"))
    return F.when(c.rlike(pattern) & (balls <= 5), overs * 6 + balls)


def strip_unicode(c) -> Column:
    """Removes Unicode whitespace (tab and U+00A0 included) from both ends."""
    return F.regexp_replace(_col(c), OUTER_UNICODE_SPACE, "")


def squash_spaces(c) -> Column:
    """Strips outer Unicode whitespace and collapses inner runs to one space."""
    return F.regexp_replace(strip_unicode(c), r"(?U)\s+", " ")


def clean_run_rates(c) -> Column:
    """The run-rate clean-up of the score page, three literal replacements in order.

    No-break space becomes a comma, then bullet-comma becomes a space, then colon-comma
    becomes a colon.
    """
    c = F.replace(_col(c), F.lit("\u00a0"), F.lit(","))
    c = F.replace(c, F.lit("•,"), F.lit(" "))
    return F.replace(c, F.lit(":,"), F.lit(":"))


def parse_utc(c, fmt: str = TIME_FORMAT) -> Column:
    """Strictly parses text in ``fmt`` as a UTC time, whatever the session time zone."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(fmt + " Z"))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_floor(ts, seconds: int) -> Column:
    """Timestamp truncated to a multiple of ``seconds`` since the epoch (UTC buckets)."""
    step = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(step)) * F.lit(step))


def format_utc(ts) -> Column:
    """Formats a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), TIME_FORMAT)


def ratio(num, den, scale: float = 1.0) -> Column:
    """``scale * num / den`` as a double, null when the divisor is zero or null."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, F.lit(scale) * num.cast("double") / den.cast("double"))

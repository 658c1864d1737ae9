"""Parsing of text columns into typed values.

Every parser is a native Spark expression and turns bad input into NULL rather
than failing the job, so one dirty row never stops a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss', an optional fraction, 'T' allowed for the space and an
# optional trailing 'Z'; outer white space is removed first.
STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?$"

# A plain decimal number: optional sign, digits with an optional point.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"

# The same with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Whole numbers with an optional sign.
INTEGER_PATTERN = r"^[+-]?\d+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters removed from both ends of parsed text.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space, carriage returns included."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def parse_text_stamp(c) -> Column:
    """Text stamp to timestamp; zone-less stamps are read as UTC.

    Accepts 'yyyy-MM-dd HH:mm:ss' with an optional fraction, 'T' in place of
    the space and an optional 'Z'.  Anything else, impossible dates included,
    gives NULL.
    """
    t = strip_ws(c)
    # After the pattern check the only 'Z' can be the last character.
    iso = F.concat(F.translate(t, " Z", "T"), F.lit("Z"))
    return F.when(t.rlike(STAMP_PATTERN), iso.try_cast("timestamp"))


def parse_date(c, fmt: str) -> Column:
    """Strict date parse with a datetime pattern; a mismatch gives NULL."""
    return F.call_function("try_to_date", _col(c), F.lit(fmt))


def to_double(c) -> Column:
    """Numeric text to double; text that is not a number gives NULL.

    A cast alone would also take '12d' or 'Infinity'.
    """
    t = strip_ws(_col(c).cast("string"))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def to_int_truncated(c) -> Column:
    """Numeric text to int, truncating any decimal part ('3.0' gives 3)."""
    return to_double(c).try_cast("int")


def decimal_text_to_double(c, drop_spaces: bool = False) -> Column:
    """Only plain decimal text ('12', '-3.5') becomes a double; else NULL.

    Unlike a cast, this rejects 'NaN', 'Infinity' and exponents.  With
    ``drop_spaces`` every space in the text is ignored, otherwise only outer
    white space is.
    """
    t = F.regexp_replace(_col(c), " ", "") if drop_spaces else strip_ws(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def integer_text(c, lo: int | None = None, hi: int | None = None) -> Column:
    """Whole-number text (optional sign, outer spaces ignored) to int, else NULL.

    Values outside [lo, hi] give NULL too.
    """
    t = strip_ws(c)
    v = F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
    if lo is not None:
        v = F.when(v >= lo, v)
    if hi is not None:
        v = F.when(v <= hi, v)
    return v


def ntz_as_utc(c) -> Column:
    """A zone-less timestamp read as a UTC instant, whatever the session zone."""
    text = F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    return F.concat(text, F.lit("Z")).cast("timestamp")


def utc_wall_clock(c) -> Column:
    """An instant as its zone-less UTC wall-clock time, whatever the session zone."""
    micros = F.unix_micros(_col(c))
    seconds = (micros.cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_date(c) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(utc_wall_clock(c))

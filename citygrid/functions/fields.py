"""Column expressions that turn raw CSV text fields into typed values.

Every parser is a plain Spark expression, so it runs inside whole-stage
codegen. Text that does not parse becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as exported: optional sign, digits with an optional
# fraction, an optional exponent. 'NaN', 'Infinity', '1..2' and '40.7x3' do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DIGITS_PATTERN = r"^[0-9]+$"

# Time layouts of the monthly exports, in Spark datetime pattern syntax.
ISO_SECONDS = "yyyy-MM-dd HH:mm:ss"
US_SECONDS = "M/d/yyyy H:mm:ss"
US_MINUTES = "M/d/yyyy H:mm"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_field(c) -> Column:
    """Trim blanks, drop one pair of surrounding double quotes, trim again."""
    t = F.trim(_c(c))
    quoted = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    return F.trim(F.when(quoted, t.substr(F.lit(2), F.length(t) - 2)).otherwise(t))


def blank_to_null(c) -> Column:
    """Trimmed text, NULL when empty."""
    t = F.trim(_c(c))
    return F.when(t != "", t)


def parse_double(c, trim: bool = True) -> Column:
    """Finite decimal value of a text field, else NULL."""
    t = F.trim(_c(c)) if trim else _c(c)
    v = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_long(c, trim: bool = True) -> Column:
    """Integer value of a text field (no fraction), else NULL."""
    t = F.trim(_c(c)) if trim else _c(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_int(c, trim: bool = True) -> Column:
    t = F.trim(_c(c)) if trim else _c(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_digits(c) -> Column:
    return F.coalesce(_c(c).rlike(DIGITS_PATTERN), F.lit(False))


def parse_iso_time(c) -> Column:
    """'YYYY-MM-DD HH:MM:SS' as a timestamp in session-local wall-clock time, else NULL."""
    return F.try_to_timestamp(F.trim(_c(c)), F.lit(ISO_SECONDS))


def parse_any_time(c) -> Column:
    """The three layouts of the bike exports.

    The layout is picked from the shape of the text first, so each value is
    parsed once with the one layout that can fit it.
    """
    t = F.trim(_c(c))
    return (
        F.when(t.rlike(r"^[0-9]{4}-"), F.try_to_timestamp(t, F.lit(ISO_SECONDS)))
        .when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$"), F.try_to_timestamp(t, F.lit(US_SECONDS)))
        .when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"), F.try_to_timestamp(t, F.lit(US_MINUTES)))
    )


def iso_clock(c) -> Column:
    """'YYYY-MM-DD HH:MM:SS' as the wall-clock time written, free of any time zone, else NULL."""
    t = F.trim(_c(c))
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"), t.try_cast("timestamp_ntz"))


def any_clock(c) -> Column:
    """The three layouts of the bike exports as the wall-clock time written, free of any time zone."""
    t = F.trim(_c(c))
    day = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}:[0-9]{2})"
    iso = F.when(t.rlike(day + "$"), F.regexp_replace(t, day, "$3-$1-$2 $4:00")).when(
        t.rlike(day + ":[0-9]{2}$"), F.regexp_replace(t, day, "$3-$1-$2 $4")
    )
    return F.coalesce(iso.try_cast("timestamp_ntz"), iso_clock(t))


def file_period(c) -> Column:
    """The month of a file as YYYY-MM, from names such as taxi_2011-05.csv or 201409-trips.csv."""
    return F.regexp_replace(F.regexp_extract(_c(c), r"([0-9]{4}-?[0-9]{2})", 1), r"^([0-9]{4})([0-9]{2})$", "$1-$2")


def failed_parse(raw, parsed) -> Column:
    """True when a field holds non-empty text that did not parse."""
    t = F.trim(_c(raw))
    return F.coalesce((t != "") & parsed.isNull(), F.lit(False))

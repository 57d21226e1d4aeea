"""Column expressions shared by the jobs.

Everything here builds JVM-side Catalyst expressions, so the jobs that use
them stay inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that the catalog export uses for a missing value; a cell equal to
# one of them (exactly, no stripping) is read as null.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Collation under which names are compared: Unicode root collation at primary
# strength, so case and accents are ignored.
NAME_COLLATION = "UNICODE_CI_AI"

# Decimal text accepted by the lenient number reader: sign, digits with an
# optional fraction, optional exponent; no thousands separators.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# Surrounding white space in the Unicode sense (White_Space property).
_EDGE_SPACE = r"(?U)^\s+|\s+$"

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove surrounding Unicode white space (tabs and no-break spaces too)."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def missing_to_null(c: str | Column) -> Column:
    """Null for a null cell or a cell that is exactly a missing-value token."""
    c = col_(c)
    return F.when(c.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def lenient_double(c: str | Column) -> Column:
    """Read decimal text (after stripping) as a double; null when unreadable."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast("double"))


def lenient_int(c: str | Column) -> Column:
    """Decimal text truncated toward zero to an int; null when unreadable,
    infinite, NaN or outside the int range."""
    d = lenient_double(c)
    t = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    ok = (~F.isnan(d)) & (t >= INT_MIN) & (t <= INT_MAX)
    return F.when(ok, t.try_cast("int"))


def lenient_float(c: str | Column) -> Column:
    """Decimal text as a 32-bit float; null when unreadable, infinite or NaN."""
    s = strip(c)
    f = F.when(s.rlike(DECIMAL_TEXT), s.try_cast("float"))
    return F.when(~F.isnan(f) & (F.abs(f) != F.lit(float("inf"))), f)


def text_flag(c: str | Column) -> Column:
    """True when the stripped text is `true` in any case, otherwise false."""
    c = col_(c)
    return F.when(c.isNotNull(), F.lower(strip(c)) == F.lit("true"))


def name_key(c: str | Column) -> Column:
    """The name under case- and accent-insensitive comparison."""
    return F.collate(col_(c), NAME_COLLATION)


def exact_round(c: str | Column, digits: int) -> Column:
    """Round a double to `digits` decimals the way printf('%.Nf') and Python's
    round do: by the exact binary value, exact ties to even.

    `format_number` rounds correctly except when the value lies below the last
    kept decimal, so that case is decided directly: for one to three decimals
    the double nearest to the midpoint 0.5 * 10**-digits lies above it.
    """
    x = col_(c).cast("double")
    unit = 10.0 ** -digits
    formatted = F.regexp_replace(F.format_number(x, digits), ",", "").cast("double")
    tiny = F.when(F.abs(x) >= unit / 2, F.signum(x) * unit).otherwise(F.signum(x) * 0.0)
    return F.when(x.isNull(), F.lit(None).cast("double")).when(F.abs(x) < unit, tiny).otherwise(formatted)


def half_up_round(c: str | Column, digits: int) -> Column:
    """SQL ROUND: half away from zero on the decimal value of the double."""
    return F.round(col_(c).cast("double"), digits)


def hours(ms: str | Column) -> Column:
    """Milliseconds to hours at one decimal, rounded as printf does."""
    return exact_round(col_(ms).cast("double") / 3_600_000.0, 1)


def is_http_error(status: str | Column) -> Column:
    s = col_(status)
    return (s >= 500) & (s <= 599)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col_(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """An instant truncated to its UTC hour."""
    micros = F.unix_micros(col_(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(3_600_000_000)) * F.lit(3_600_000_000))

"""Column expressions shared by the operators. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label the cleaners and gold fills put in place of a missing text value ("not informed").
NOT_INFORMED = "N/I"

# A well-formed customer id: exactly 20 hex digits, either case, optionally followed by
# one final newline (as ^[a-fA-F0-9]{20}$ accepts); the explicit form below accepts
# exactly that newline and no other line terminator.
HEX_ID_PATTERN = r"^[0-9a-fA-F]{20}\n?\z"

# The same, tolerating any one final line terminator: line feed, carriage return, both, U+0085,
# U+2028 or U+2029.
HEX_ID_LINE_PATTERN = r"^[0-9a-fA-F]{20}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?\z"

# ASCII letters, upper case then lower case, for case folding that leaves accents alone.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

SECONDS_PER_DAY = 86400


def as_date_literal(value) -> Column:
    """A date literal from a ``date`` or ISO ``'yyyy-MM-dd'`` string."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def age_in_years(birth: Column | str, as_of=None) -> Column:
    """Year of ``as_of`` minus birth year, ignoring month and day; null stays null.

    ``as_of`` defaults to the current date. A future birth date gives a negative age.
    """
    birth = F.col(birth) if isinstance(birth, str) else birth
    ref = F.current_date() if as_of is None else as_date_literal(as_of)
    return (F.year(ref) - F.year(birth)).cast("int")


def month_start(day: Column | str) -> Column:
    """First day of the month of a date; null stays null."""
    return F.trunc(F.col(day) if isinstance(day, str) else day, "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_midnight_seconds(day: Column | str, plus_days: int = 0) -> Column:
    """Epoch seconds of 00:00 UTC of a date plus ``plus_days``."""
    day = F.col(day) if isinstance(day, str) else day
    return (F.unix_date(day) + F.lit(plus_days)).cast("long") * SECONDS_PER_DAY


def line_amount(price: Column | str, quantity: Column | str) -> Column:
    """Exact value of a sale line: unit price times quantity, null when either is null."""
    price = F.col(price) if isinstance(price, str) else price
    quantity = F.col(quantity) if isinstance(quantity, str) else quantity
    return price * quantity.cast("decimal(10,0)")


def exact_sum(amount: Column) -> Column:
    """Sum of decimal amounts as decimal(38,2), 0 for an empty or all-null group."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,2)")


def is_hex_id(value: Column | str, pattern: str = HEX_ID_PATTERN) -> Column:
    """True when an id is 20 hex digits (one final newline tolerated); null for null.

    ``HEX_ID_LINE_PATTERN`` tolerates every line terminator.
    """
    value = F.col(value) if isinstance(value, str) else value
    return value.rlike(pattern)


def first_ascii_letter(value: Column | str) -> Column:
    """First character in a-z or A-Z, '' when there is none, null for null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.regexp_extract(value, "[a-zA-Z]", 0)


def first_digit(value: Column | str) -> Column:
    """First character in 0-9, '' when there is none, null for null."""
    value = F.col(value) if isinstance(value, str) else value
    return F.regexp_extract(value, "[0-9]", 0)


def normalized_id(value: Column | str) -> Column:
    """Id with spaces, tabs and newlines stripped from both ends and ASCII letters lower-cased."""
    value = F.col(value) if isinstance(value, str) else value
    stripped = F.regexp_replace(value, r"^[ \t\n]+|[ \t\n]+\z", "")
    return F.translate(stripped, ASCII_UPPER, ASCII_LOWER)


def customer_key(value: Column | str) -> Column:
    """What tells real customers apart: their id without outer white space (carriage returns
    included), ASCII letters lower-cased."""
    value = F.col(value) if isinstance(value, str) else value
    return F.translate(F.btrim(value, F.lit(" \t\r\n")), ASCII_UPPER, ASCII_LOWER)

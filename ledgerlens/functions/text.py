"""Parsing and coding of raw ledger text, as native Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.config import CHANNEL_UNKNOWN, CURRENCY_KEPT, CURRENCY_OTHER

# Characters with the Unicode White_Space property (tab to carriage return,
# space, next line, no-break space, ogham space, the en quad to hair space
# range, line and paragraph separators, narrow no-break space, medium
# mathematical space and the ideographic space U+3000).
WHITE_SPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
_EDGE_SPACE = f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"
# The same characters as one string, for trimming without a regular expression.
WHITE_SPACE_CHARS = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted date texts: ISO dates, eight digits, and year/month/day with
# one- or two-digit month and day.
_ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
_COMPACT_DATE = r"^([0-9]{4})([0-9]{2})([0-9]{2})\z"
_SLASH_DATE = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"

_DIGITS = r"^[0-9]+\z"
# A number as people write it; a cast alone would also accept suffixes such as 1d.
_PLAIN_NUMBER = r"^\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Minutes of day bounding the night and the two peak periods.
NIGHT_FROM, NIGHT_UNTIL = 1320, 360
PEAKS = ((540, 720), (840, 1020))


def strip_white_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; keep case and inner text."""
    return F.btrim(c.cast("string"), F.lit(WHITE_SPACE_CHARS))


def clean_id(c: Column) -> Column:
    """An account id without edge white space; empty text becomes null."""
    s = strip_white_space(c)
    return F.when(s != "", s)


def has_edge_space(c: Column) -> Column:
    """True where the text starts or ends with Unicode white space."""
    return c.rlike(f"^{WHITE_SPACE_CLASS}|{WHITE_SPACE_CLASS}$")


def _ymd(c: Column, pattern: str) -> Column:
    y = F.regexp_extract(c, pattern, 1)
    m = F.lpad(F.regexp_extract(c, pattern, 2), 2, "0")
    d = F.lpad(F.regexp_extract(c, pattern, 3), 2, "0")
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")


def parse_date_text(c: Column) -> Column:
    """Parse a date text in one of the accepted forms; invalid text gives null.

    The form is recognised first, so a number like ``1200`` is never read as a
    year, and the calendar check rejects days such as 2024-02-30.
    """
    return (
        F.when(c.rlike(_ISO_DATE), _ymd(c, _ISO_DATE))
        .when(c.rlike(_COMPACT_DATE), _ymd(c, _COMPACT_DATE))
        .when(c.rlike(_SLASH_DATE), _ymd(c, _SLASH_DATE))
    )


def minute_of_day(c: Column) -> Column:
    """Minute of day of a time text, with no range check.

    With a colon: 60 * first part + second part, further parts ignored, both
    parts ASCII digits. Exactly four digits: HHMM. Other digit strings: the
    minute count itself. Anything else: null.
    """
    parts = F.split(c, ":")
    first, second = parts.getItem(0), parts.getItem(1)
    colon = F.when(
        first.rlike(_DIGITS) & second.rlike(_DIGITS),
        # Parts may be far too large for a minute count; such a time is null, not an error.
        F.try_add(F.try_multiply(first.try_cast("bigint"), F.lit(60)), second.try_cast("bigint")).try_cast("int"),
    )
    hhmm = F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 3, 2).cast("int")
    return (
        F.when(c.contains(":"), colon)
        .when(c.rlike(r"^[0-9]{4}\z"), hhmm)
        .when(c.rlike(_DIGITS), c.try_cast("int"))
        .cast("int")
    )


def five_minute_bin(m: Column) -> Column:
    """Start minute of the five-minute bin holding minute ``m``."""
    return (F.floor(m / 5) * 5).cast("int")


def night_flag(m: Column) -> Column:
    """1 from 22:00 up to 06:00, 0 otherwise and for a missing time."""
    return F.when((m >= NIGHT_FROM) | (m < NIGHT_UNTIL), 1).otherwise(0)


def peak_flag(m: Column) -> Column:
    """1 in the morning and afternoon peak periods, 0 otherwise and for a missing time."""
    test = None
    for lo, hi in PEAKS:
        part = (m >= lo) & (m < hi)
        test = part if test is None else (test | part)
    return F.when(test, 1).otherwise(0)


def self_transfer_code(c: Column) -> Column:
    """Exactly ``Y`` is 1, exactly ``N`` is 0, anything else or null is -1."""
    return F.when(c == "Y", 1).when(c == "N", 0).otherwise(-1)


def in_bank_flag(c: Column) -> Column:
    """1 where the account-type text reads as the number 1 (``01`` does), else 0."""
    return F.when(c.rlike(_PLAIN_NUMBER) & (c.try_cast("double") == 1), 1).otherwise(0)


def currency_bucket(c: Column) -> Column:
    """Upper-cased TWD or USD; every other value and null become OTHER."""
    u = F.upper(c)
    return F.when(u.isin(*CURRENCY_KEPT), u).otherwise(F.lit(CURRENCY_OTHER))


def channel_code(c: Column) -> Column:
    """The channel text as stored; a missing channel becomes UNK."""
    return F.coalesce(c, F.lit(CHANNEL_UNKNOWN))

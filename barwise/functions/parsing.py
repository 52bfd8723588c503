"""Typing of vendor text fields.

Vendor files carry every field as text. These functions turn text into typed
values and give NULL, never an error, for anything malformed, whatever the
session's ANSI setting. The accepted forms are strict on purpose: a pattern
check runs before the cast, so text that Spark's lenient cast would accept
(thousands separators aside, e.g. ``"2016-01-04 junk"`` as a date or
``"NaN"`` as a number) is still rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO calendar date, exactly yyyy-mm-dd. (\z ends the text; $ would allow a line break after it.)
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Plain decimal number: optional sign, digits, optional fraction; no separators or exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Calendar date as mm/dd/yyyy.
US_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
# Decimal number with a comma between each three digits of the whole part.
GROUPED_PATTERN = r"^[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]*)?\z"
# Symbol of five capital letters, with .B for a second share class.
TICKER_PATTERN = r"^[A-Z]{5}([.]B)?\z"
# Decimal number as a machine writes it, optionally with an exponent (6.95E-4).
FLOAT_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Plain integer: optional sign and digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """ISO ``yyyy-mm-dd`` text to a date; anything else (other layouts, empty,
    ``N/A``, impossible days such as ``2016-02-30``) gives NULL."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def parse_price(c: str | Column) -> Column:
    """Plain decimal text to double; ``N/A``, ``-``, ``1,234.50``, empty give NULL."""
    text = _col(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_us_date(c: str | Column) -> Column:
    """``mm/dd/yyyy`` text to a date; anything else, impossible days included, gives NULL."""
    text = _col(c)
    return F.when(text.rlike(US_DATE_PATTERN), F.try_to_date(text, "MM/dd/yyyy"))


def parse_grouped_price(c: str | Column) -> Column:
    """Like ``parse_price``, but commas between the thousands are allowed: ``1,234.50`` is 1234.5."""
    text = _col(c)
    return parse_price(F.when(text.rlike(GROUPED_PATTERN), F.replace(text, F.lit(","), F.lit(""))).otherwise(text))


def tidy_ticker(c: str | Column) -> Column:
    """The symbol in capital letters and without spaces around it; NULL if it is none then."""
    # Only a-z change: upper() would also turn some other letters into A-Z.
    letters = "abcdefghijklmnopqrstuvwxyz"
    symbol = F.translate(F.trim(_col(c)), letters, letters.upper())
    return F.when(symbol.rlike(TICKER_PATTERN), symbol)


def parse_long(c: str | Column) -> Column:
    """Integer text to a 64-bit integer; fractional or empty text gives NULL.

    Values above the 32-bit range are kept; only 64-bit overflow gives NULL.
    """
    text = _col(c)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def parse_double(c: str | Column) -> Column:
    """Decimal text, exponent allowed, to double; for values written by a
    machine (CSV hand-offs), where ``6.95E-4`` is a valid number."""
    text = _col(c)
    return F.when(text.rlike(FLOAT_PATTERN), text.try_cast("double"))

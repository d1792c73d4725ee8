"""Column parsers for text feeds.

Every function takes and returns a ``Column`` built only from Spark
built-ins, so parsing stays inside whole-stage code generation and never
calls Python per row.  Lenient parsers return NULL for text they cannot
read; strict predicates say whether a text has exactly the expected form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A number written with an exponent, such as 1e+05.
_EXPONENT_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[eE][+-]?[0-9]+$"
# Up to nine digits: always within the 32-bit range.
_SHORT_DIGITS = r"^[0-9]{1,9}\z"


def lenient_int(c: ColumnLike) -> Column:
    """Text to int: trim spaces, read as a decimal number, truncate toward zero.

    ``'7'``, ``'007'``, ``'7.0'`` and ``'7.6'`` give 7, ``'1e+05'`` gives
    100000.  Non-numeric text, ``'NA'``, empty text and values outside the
    32-bit range give NULL.  The decimal step keeps plain numbers exact
    (eighteen fractional digits make rounding before truncation
    negligible); exponent forms whose scale a decimal cannot hold, such as
    ``'0e058'``, are read as doubles, exact for every 32-bit integer.
    Short runs of digits, nearly every id, skip both steps, and text without
    any digit is not tried as a number.
    """
    text = F.trim(_col(c).cast("string"))
    digits = F.when(text.rlike(_SHORT_DIGITS), text.try_cast("int"))
    exact = F.when(text.rlike(r"\p{Nd}"), text.try_cast("decimal(38,18)").try_cast("int"))
    scientific = F.when(text.rlike(_EXPONENT_NUMBER), text.try_cast("double").try_cast("int"))
    return F.coalesce(digits, exact, scientific)


# A plain decimal number after the decimal-comma translation: optional sign,
# digits with an optional point.  No spaces and no exponent.
_PLAIN_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"


def locale_decimal(c: ColumnLike, group: str = ".", point: str = ",") -> Column:
    """Decimal-comma text to ``decimal(18,8)``.

    Every ``group`` character is deleted and ``point`` becomes ``.``, then
    the text is read with half-up rounding to eight decimals.  Malformed
    text, ``'NA'``, empty text, text with spaces or more than ten integer
    digits give NULL.  ``'1.234,5'`` is 1234.5 and, because every dot is a
    group separator, ``'-23.55052'`` is -2355052.
    """
    translated = F.replace(F.replace(_col(c).cast("string"), F.lit(group), F.lit("")), F.lit(point), F.lit("."))
    return F.when(translated.rlike(_PLAIN_NUMBER), translated.try_cast("decimal(18,8)"))


# yyyy-MM-dd with a year from 0001: year 0000 names no date of the common era.
_ISO_DATE = r"^([0-9]{3}[1-9]|[0-9]{2}[1-9][0-9]|[0-9][1-9][0-9]{2}|[1-9][0-9]{3})-[0-9]{2}-[0-9]{2}\z"


def is_iso_date(c: ColumnLike) -> Column:
    """True when the text is exactly ``yyyy-MM-dd`` naming a real date; NULL text is false."""
    text = _col(c).cast("string")
    return F.coalesce(text.rlike(_ISO_DATE) & text.try_cast("date").isNotNull(), F.lit(False))


def strict_date(c: ColumnLike) -> Column:
    """``yyyy-MM-dd`` text to a date; any other form, or an impossible date, is NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


_HHMMSS = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def is_hhmmss(c: ColumnLike) -> Column:
    """True when the text is exactly ``HH:mm:ss`` with hours 00-23; NULL text is false."""
    return F.coalesce(_col(c).cast("string").rlike(_HHMMSS), F.lit(False))


def is_digits(c: ColumnLike) -> Column:
    """True when the text is one or more ASCII digits and nothing else; NULL is false."""
    return F.coalesce(_col(c).cast("string").rlike(r"^[0-9]+$"), F.lit(False))


def hour_of_day(c: ColumnLike) -> Column:
    """Hour from a time text that starts with two digits 00-23 and ``:``; else NULL."""
    text = _col(c).cast("string")
    return F.when(text.rlike(r"^([01][0-9]|2[0-3]):"), F.substring(text, 1, 2).cast("int"))


def trimmed_upper(c: ColumnLike) -> Column:
    """Trim spaces and upper-case; text that becomes empty is NULL."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def trimmed(c: ColumnLike) -> Column:
    """Trim spaces; text that becomes empty is NULL."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def utc_date(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def normalize_column_name(name: str) -> str:
    """Header name as stored: lower case, every space turned into ``_``."""
    return name.lower().replace(" ", "_")


def strict_int(c: ColumnLike) -> Column:
    """Text to int that fails the job on malformed text (under ANSI mode), for counts that must be clean."""
    return _col(c).cast("string").cast("int")


def parse_date(c: ColumnLike, fmt: str = "yyyy-MM-dd", *, lenient: bool = True) -> Column:
    """Text to date with ``fmt``; malformed text is NULL when ``lenient``, else fails the job (ANSI mode)."""
    text = _col(c).cast("string")
    return F.try_to_date(text, fmt) if lenient else F.to_date(text, fmt)


def time_text(c: ColumnLike, *, from_timestamp: bool = False) -> Column:
    """Time of day as text: text passes through unchanged; a timestamp column is rendered ``HH:mm:ss``.

    Keeps a type-inferred time (which carries the load date) from leaking
    the date into the stored text.
    """
    col = _col(c)
    return F.date_format(col, "HH:mm:ss") if from_timestamp else col.cast("string")

"""Shared column helpers: stripping, title case, rounding, time text.

All helpers build native Spark expressions, so they run inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip sees it: Unicode White_Space plus the
# four ASCII separator controls.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_SECOND = 1_000_000


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer white space, tabs and line breaks included."""
    return F.regexp_replace(col(c), _STRIP_RE, "")


def is_blank(c: Column | str) -> Column:
    """True when NULL or only white space."""
    c = col(c)
    return c.isNull() | (strip(c) == "")


def empty_to_null(c: Column | str) -> Column:
    """NULL for NULL or the empty string (no trimming)."""
    c = col(c)
    return F.when(c != "", c)


def title_case(c: Column | str) -> Column:
    """Upper-case each letter that follows a non-letter, lower-case the rest.

    Splitting at every non-letter/letter boundary and title-casing each piece
    gives `Taita-Taveta` and `Murang'A`, which plain `initcap` does not.
    """
    pieces = F.split(col(c), r"(?<=\P{L})(?=\p{L})", -1)
    return F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")


def round_half_away(c: Column | str, places: int = 0) -> Column:
    """Round a double half away from zero, on its scaled value.

    Scaling first makes 1.005 round to 1.0, as most SQL engines do, rather than
    to 1.01 as rounding the shortest decimal text would.
    """
    c = col(c)
    if places == 0:
        return F.round(c, 0)
    scale = float(10**places)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def rounded_ratio(num: Column | str, den: Column | str, factor: int, places: int) -> Column:
    """factor * num / den rounded half away from zero, exactly, for counts.

    Works on whole numbers, so the result never depends on floating point
    error near a half. NULL when den is 0 or NULL.
    """
    num, den = col(num).cast("long"), col(den).cast("long")
    scaled = F.lit(factor * 10**places) * num
    # floor((2 * scaled + den) / (2 * den)) for non-negative counts.
    q = F.floor((F.lit(2) * scaled + den) / (F.lit(2) * den))
    return F.when(den > 0, q.cast("double") / F.lit(float(10**places)))


def _day_and_rest(ts: Column, offset_micros: int = 0):
    us = F.unix_micros(ts) + F.lit(offset_micros)
    rest = F.pmod(us, F.lit(_MICROS_PER_DAY))
    day = ((us - rest) / F.lit(_MICROS_PER_DAY)).cast("int")
    return day, rest


def local_date(ts: Column | str, offset_hours: int) -> Column:
    """Calendar date of a timestamp at a fixed UTC offset, whatever the session zone."""
    day, _ = _day_and_rest(col(ts), offset_hours * _MICROS_PER_HOUR)
    return F.date_from_unix_date(day)


def utc_iso_text(ts: Column | str) -> Column:
    """Timestamp as `YYYY-MM-DDTHH:MM:SS.ffffff+00:00`, whatever the session zone."""
    ts = col(ts)
    day, rest = _day_and_rest(ts)

    def part(divisor: int, modulus: int, width: int) -> Column:
        v = F.pmod((rest / F.lit(divisor)).cast("long"), F.lit(modulus))
        return F.lpad(v.cast("string"), width, "0")

    text = F.concat(
        F.date_from_unix_date(day).cast("string"),
        F.lit("T"),
        part(_MICROS_PER_HOUR, 24, 2),
        F.lit(":"),
        part(_MICROS_PER_MINUTE, 60, 2),
        F.lit(":"),
        part(_MICROS_PER_SECOND, 60, 2),
        F.lit("."),
        F.lpad(F.pmod(rest, F.lit(_MICROS_PER_SECOND)).cast("string"), 6, "0"),
        F.lit("+00:00"),
    )
    return F.when(ts.isNotNull(), text)


# A plain number as text: optional sign, digits, optional fraction (a dot and
# digits), optional exponent.
PLAIN_NUMBER_RE = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def plain_number(c: Column | str) -> Column:
    """The text as a double when, stripped, it is a plain finite number; else NULL."""
    s = strip(c)
    value = F.when(s.rlike(PLAIN_NUMBER_RE), s.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


# An ISO calendar date, YYYY-MM-DD, and nothing after it (`$` would allow a line break).
ISO_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def iso_date(c: Column | str) -> Column:
    """The text as a date when it is exactly a valid YYYY-MM-DD date; else NULL."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_RE), c.try_cast("date"))


def first_match(subject: Column, rules, default: Column | None) -> Column:
    """Label of the first rule, in order, whose pattern the subject contains."""
    expr = None
    for pattern, label in rules:
        cond = subject.contains(pattern)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is not None:
        expr = expr.otherwise(default)
    return expr

"""Standardize phone numbers, email addresses and dates. Standardizing null always returns null."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablelens.functions.columns import let

# Unanchored detection patterns: any value containing a match is a candidate phone number or email address.
PHONE_PATTERN = r"(?U)\d[-. ]?\(?\d{1,3}\)?[-. ]?\d{1,4}[-. ]?\d"
EMAIL_PATTERN = r"(?U)\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\b"

# Date formats are tried in order, so month-first takes precedence over day-first.
DATE_FORMATS = (
    "{year}-{month}-{day}{optional_time}",
    "{year}/{month}/{day}",
    "{month}/{day}/{year}",
    "{day}/{month}/{year}",
    "{month}-{day}-{short_year}",
    "{day}-{month}-{short_year}",
    "{month_name} {day}, {year}",
    "{day} {month_name} {year}",
    "{year}{padded_month}{padded_day}",
)
MONTH_NAMES = "january february march april may june july august september october november december".split()
# Two-digit years at or above the pivot map to the 1900s, the rest to the 2000s.
CENTURY_PIVOT = 69

_DATE_PARTS = {
    "year": r"(?<year>(?!0000)\d{4})",
    "short_year": r"(?<year>\d{2})",
    "month": r"(?<month>0?[1-9]|1[0-2])",
    "padded_month": r"(?<month>0[1-9]|1[0-2])",
    "month_name": "(?<month>(?i:"
    + "|".join(f"{name}|{name[:3]}" for name in MONTH_NAMES)
    + "))",
    "day": r"(?<day>\d{1,2})",
    "padded_day": r"(?<day>\d{2})",
    "optional_time": r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(?:Z|[+-]\d{2}:\d{2})?)?",
}


def standardize_phone(phone: Column) -> Column:
    """Format a phone number as ``+digits``, appending `` Ext digits`` if digits follow the first comma or "ext"."""
    parts = F.split(phone, "(?i),|ext", 3)
    main_number, extension = (
        F.regexp_replace(F.get(parts, index), r"\P{Nd}+", "") for index in (0, 1)
    )
    suffix = F.when(extension != "", F.concat(F.lit(" Ext "), extension)).otherwise("")
    return F.concat(F.lit("+"), main_number, suffix)


def standardize_email(email: Column) -> Column:
    """Replace a spelled-out " at " with ``@``, and append ``.com`` if the domain has no dot."""
    address = F.regexp_replace(email, r"(?U)(?<!\s)\s++[Aa][Tt]\s++", "@")
    is_missing_tld = address.rlike(r"\A[^@]*+@[^@.]++(?:@|\z)")
    return F.concat(address, F.when(is_missing_tld, ".com").otherwise(""))


def standardize_date(text: Column, spellings: Sequence[str] = DATE_FORMATS) -> Column:
    """Convert to ``yyyy-MM-dd`` using the first format that fully matches and gives a valid date, or null if none does.

    Each format in ``spellings`` is a regular expression with the placeholders used in ``DATE_FORMATS``. Times and
    time zones are dropped without conversion, so the result is independent of the session configuration.
    """
    date = let(
        F.trim(text),
        lambda trimmed: F.coalesce(*(_parse_date(trimmed, fmt) for fmt in spellings)),
    )
    return date.cast("string")


def _parse_date(text: Column, date_format: str) -> Column:
    pattern = rf"\A{date_format.format(**_DATE_PARTS)}\z"

    def expand_groups(template: str) -> Column:
        return F.regexp_replace(text, pattern, template)

    if "{month_name}" in date_format:
        abbreviations = F.lit(",".join(name[:3] for name in MONTH_NAMES))
        month = F.find_in_set(
            F.lower(F.substring(expand_groups("${month}"), 1, 3)), abbreviations
        )
        iso_date = F.concat(
            expand_groups("${year}-"), month.cast("string"), expand_groups("-${day}")
        )
    else:
        iso_date = expand_groups("${year}-${month}-${day}")
    if "{short_year}" in date_format:
        iso_date = F.concat(
            F.when(expand_groups("${year}") >= str(CENTURY_PIVOT), "19").otherwise(
                "20"
            ),
            iso_date,
        )
    return F.when(text.rlike(pattern), iso_date.try_cast("date"))


def looks_like_phone(text: Column) -> Column:
    return text.rlike(PHONE_PATTERN)


def looks_like_email(text: Column) -> Column:
    return text.contains("@") & text.rlike(EMAIL_PATTERN)


def looks_like_date(text: Column) -> Column:
    return standardize_date(text).isNotNull()


def is_phone(text: Column) -> Column:
    """Check for seven or more digits formatted as a phone number. Digit-only strings and dates are excluded."""
    has_phone_format = text.rlike(r"(?U)\A\s*\+?(?:[-.\s()]*+\d){7}") & text.rlike(
        r"(?U)\D"
    )
    return has_phone_format & ~looks_like_date(text)


def is_email(text: Column) -> Column:
    """Check whether the text is an email address, or one that ``standardize_email`` can repair."""
    return standardize_email(text).rlike(r"\A\s*+[^@\s]++@[^@\s]++\s*+\z")


class FormatRule(NamedTuple):
    """Detection and standardization functions for one format.

    ``recognizes`` is the lenient check that guards applying a rule; ``fits`` is the strict check used to suggest one.
    """

    name: str
    recognizes: Callable[[Column], Column]
    fits: Callable[[Column], Column]
    standardize: Callable[[Column], Column]


# Supported formats, keyed by the label used in rule tables.
FORMATS = {
    "phone number format": FormatRule(
        "phone", looks_like_phone, is_phone, standardize_phone
    ),
    "email format": FormatRule("email", looks_like_email, is_email, standardize_email),
    "date format": FormatRule(
        "date", looks_like_date, looks_like_date, standardize_date
    ),
}

"""Date and time parsing as Spark Column expressions.

Everything here stays inside Catalyst (no Python UDFs): text is checked
against a strict shape with a regular expression, then converted with a
``try_`` cast or ``try_to_date`` so impossible calendar values give NULL
instead of failing the query under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted payment time layouts: date and time with a space or 'T', or a bare date.
PAYMENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payment_time(c) -> Column:
    """Text to ``timestamp_ntz``: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd'T'HH:mm:ss``
    or ``yyyy-MM-dd`` (midnight), after trimming spaces; anything else is NULL.

    The shape check keeps the cast from accepting looser layouts; the cast
    itself rejects impossible values such as month 13 or February 30.
    """
    s = F.trim(_col(c))
    return F.when(s.rlike(PAYMENT_TIME_SHAPE), s.try_cast("timestamp_ntz"))


def week_ending_monday(d) -> Column:
    """Label of the Tuesday-to-Monday week holding date ``d``: its Monday."""
    return F.next_day(F.date_sub(_col(d), 1), "Mon")


def try_dates(s: Column, patterns: list[str]) -> Column:
    """First pattern that reads ``s`` as a real calendar date, else NULL."""
    return F.coalesce(*[F.try_to_date(s, p) for p in patterns])


# Format cascade for birthdays: ISO, then month-first, then day-first.
CASCADE_PATTERNS = ["yyyy-M-d", "M/d/yyyy", "d/M/yyyy"]
# Automatic detection: ISO, day-month-name-year (English abbreviation), month-first.
AUTO_PATTERNS = ["yyyy-M-d", "d-MMM-yyyy", "M/d/yyyy"]
# Formats every country also accepts.
COMMON_PATTERNS = ["yyyy-M-d", "d-MMM-yyyy"]

# Country conventions (normalised lower-case names) to their date patterns.
COUNTRY_PATTERNS = {
    "united states": ["M/d/yyyy"],
    "brazil": ["d/M/yyyy"],
    "france": ["d/M/yyyy"],
    "spain": ["d/M/yyyy"],
    "united kingdom": ["d/M/yyyy"],
    "india": ["d/M/yyyy"],
    "germany": ["d.M.yyyy"],
    "austria": ["d.M.yyyy"],
    "china": ["yyyy/M/d"],
    "south korea": ["yyyyMMdd"],
}

# Japanese era initials and the year before each era's first year (Showa, Heisei, Reiwa).
ERA_BASE_YEARS = {"S": 1925, "H": 1988, "R": 2018}

# Country spellings read as another country.
COUNTRY_ALIASES = {"united state": "united states"}


def normalize_country(c) -> Column:
    """Trimmed, lower-cased country with known misspellings mapped; NULL stays NULL."""
    n = F.lower(F.trim(_col(c)))
    expr = n
    for wrong, right in COUNTRY_ALIASES.items():
        expr = F.when(n == wrong, F.lit(right)).otherwise(expr)
    return expr


def japanese_era_date(s: Column) -> Column:
    """``E<n>.M.d`` with an era initial (S, H, R) to a date, else NULL."""
    m = r"^([SHR])([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{1,2})\z"
    era = F.regexp_extract(s, m, 1)
    base = F.lit(None).cast("int")
    for initial, year in ERA_BASE_YEARS.items():
        base = F.when(era == initial, F.lit(year)).otherwise(base)
    year = base + F.regexp_extract(s, m, 2).cast("int")
    month = F.regexp_extract(s, m, 3).cast("int")
    day = F.regexp_extract(s, m, 4).cast("int")
    text = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(s.rlike(m), F.try_to_date(text, "yyyy-MM-dd"))


def cascade_date(s: Column) -> Column:
    """ISO, then month-first, then day-first; bare digits never match."""
    return try_dates(s, CASCADE_PATTERNS)


def auto_date(s: Column) -> Column:
    """ISO, then ``d-MMM-yyyy`` in any case, then month-first."""
    return try_dates(s, AUTO_PATTERNS)


def country_date(s: Column, country_norm: Column) -> Column:
    """Read ``s`` by the convention of its (normalised) country.

    Known countries accept their own pattern plus the common ones; Japan also
    accepts era years; other or NULL countries fall back to the cascade.
    """
    common = try_dates(s, COMMON_PATTERNS)
    expr = cascade_date(s)
    for country, patterns in COUNTRY_PATTERNS.items():
        expr = F.when(country_norm == country, F.coalesce(try_dates(s, patterns), common)).otherwise(expr)
    expr = F.when(country_norm == "japan", F.coalesce(japanese_era_date(s), common)).otherwise(expr)
    return expr

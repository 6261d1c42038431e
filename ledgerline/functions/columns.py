"""Cleaning and parsing expressions for raw text columns.

Every function takes a column (or a column name) and returns a ``Column`` made of Spark
built-ins. None of them throws on bad input under ANSI mode: unparseable text becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Leading or trailing runs of Unicode whitespace; (?U) makes \s match all of it, not only ASCII.
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
# Letter runs and non-letter runs, used to capitalise each run of letters separately.
LETTER_RUNS = r"(\p{L}+|\P{L}+)"
# One @, no whitespace, and a dot inside the domain part.
EMAIL_PATTERN = r"(?U)^[^@\s]+@[^@\s]+\.[^@\s]+$"
# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?$"
# Spellings of a country that all mean Italy.
COUNTRY_SYNONYMS = {"italy": "Italy", "italia": "Italy"}
# Words of a truthy and a falsy flag.
TRUE_WORDS = ("yes", "true", "1")
FALSE_WORDS = ("no", "false", "0")
# Star-rating class words and their number of stars.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: ColumnOrName) -> Column:
    """Strip surrounding Unicode whitespace; NULL when nothing is left."""
    return F.nullif(F.regexp_replace(_c(c), EDGE_WHITESPACE, ""), F.lit(""))


def title_case(c: ColumnOrName) -> Column:
    """Trim, then upper-case the first letter of every run of letters and lower-case the rest.

    ``o'neil jean-luc`` becomes ``O'Neil Jean-Luc``; ``initcap`` would give ``O'neil Jean-luc``.
    """
    runs = F.regexp_extract_all(trim_text(c), F.lit(LETTER_RUNS), 1)
    rest = 1 << 30

    def cased_run(run: Column) -> Column:
        # The capital of one letter can be two, such as SS; only the first of them stays one.
        first = F.upper(F.substring(run, 1, 1))
        return F.concat(F.substring(first, 1, 1), F.lower(F.substring(first, 2, rest)), F.lower(F.substring(run, 2, rest)))

    cased = F.transform(runs, lambda r: F.when(r.rlike(r"^\p{L}"), cased_run(r)).otherwise(r))
    return F.nullif(F.array_join(cased, ""), F.lit(""))


def lower_email(c: ColumnOrName) -> Column:
    """Trimmed, lower-cased e-mail address."""
    return F.lower(trim_text(c))


def canonical_value(c: ColumnOrName, synonyms: dict[str, str] | None = None) -> Column:
    """Map known spellings (any case, trimmed) to one canonical value; title-case the rest."""
    synonyms = COUNTRY_SYNONYMS if synonyms is None else synonyms
    key = F.lower(trim_text(c))
    lookup = F.create_map(*[F.lit(x) for kv in synonyms.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, key), title_case(c))


def email_ok(c: ColumnOrName) -> Column:
    """True when the trimmed, lower-cased address has the shape ``local@domain.tld``."""
    return F.coalesce(lower_email(c).rlike(EMAIL_PATTERN), F.lit(False))


def date_any_format(c: ColumnOrName) -> Column:
    """First match of year-month-day (``-``), day/month/year or year/month/day (``/``).

    Day and month take one or two digits, the year four; impossible dates give NULL.
    """
    t = trim_text(c)
    return F.coalesce(
        F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(t, "yyyy-M-d")),
        F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"), F.try_to_date(t, "d/M/yyyy")),
        F.when(t.rlike(r"^\d{4}/\d{1,2}/\d{1,2}$"), F.try_to_date(t, "yyyy/M/d")),
    )


def date_fixed_format(c: ColumnOrName, fmt: str = "dd/MM/yyyy") -> Column:
    """Parse text in one fixed layout: ``dd/MM/yyyy`` or ``yyyy-MM-dd``; else NULL."""
    guards = {"dd/MM/yyyy": r"^\d{2}/\d{2}/\d{4}$", "yyyy-MM-dd": r"^\d{4}-\d{2}-\d{2}$"}
    col = _c(c)
    if fmt not in guards:
        return F.try_to_date(col, fmt)
    return F.when(col.rlike(guards[fmt]), F.try_to_date(col, fmt))


def timestamp_utc(c: ColumnOrName) -> Column:
    """Read an instant with a zone offset.

    Accepted: ``yyyy-MM-dd HH:mm:ss+hh:mm`` (or ``-hh:mm``), ``yyyy-MM-ddTHH:mm:ssZ`` and a bare
    ``yyyy-MM-dd`` meaning UTC midnight. Anything else gives NULL.
    """
    col = _c(c)
    offset_fmt = F.lit("yyyy-MM-dd HH:mm:ssXXX")
    return F.coalesce(
        F.when(col.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"),
               F.try_to_timestamp(col, offset_fmt)),
        F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"),
               F.try_to_timestamp(col, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))),
        F.when(col.rlike(r"^\d{4}-\d{2}-\d{2}$"),
               F.try_to_timestamp(F.concat(col, F.lit(" 00:00:00+00:00")), offset_fmt)),
    )


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / 86400).cast("int"))


def nan_to_null(c: ColumnOrName) -> Column:
    """Treat a floating NaN as missing."""
    col = _c(c)
    return F.when(~F.isnan(col), col)


def number_from_text(c: ColumnOrName) -> Column:
    """Trimmed text in plain or exponent decimal notation as a double; anything else NULL."""
    t = trim_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def integer_from_text(c: ColumnOrName) -> Column:
    """Trimmed text made only of digits as an int; anything else (``<1``, blank) NULL."""
    t = trim_text(c)
    return F.when(t.rlike(r"^\d+$"), t.try_cast("int"))


def flag_from_text(c: ColumnOrName) -> Column:
    """``yes/true/1`` as true and ``no/false/0`` as false, trimmed and in any case; else NULL."""
    t = F.lower(trim_text(c))
    return F.when(t.isin(*TRUE_WORDS), F.lit(True)).when(t.isin(*FALSE_WORDS), F.lit(False))


def week_start(d: ColumnOrName) -> Column:
    """The Monday on or before a date."""
    d = _c(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def day_name(d: ColumnOrName) -> Column:
    """Full English weekday name of a date, such as ``Monday``."""
    return F.date_format(_c(d), "EEEE")


def _hour_floor(ts: Column) -> Column:
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def hour_boundaries(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Hour boundaries crossed from ``start`` to ``end`` (10:59 to 11:01 is 1); negative if reversed."""
    s, e = _c(start), _c(end)
    return F.timestamp_diff("HOUR", _hour_floor(s), _hour_floor(e))


def rating_from_word(word: ColumnOrName) -> Column:
    """Star count of a rating word ``One`` … ``Five``; any other word gives 0."""
    lookup = F.create_map(*[F.lit(x) for kv in RATING_WORDS.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, _c(word)), F.lit(0))


def format_metric(c: ColumnOrName, digits: int = 2) -> Column:
    """Display text of a metric rounded half-even to ``digits`` decimals."""
    return F.format_number(F.bround(_c(c), digits), digits)

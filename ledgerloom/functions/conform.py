"""Cleaning expressions used when raw feed values enter the core.

Every function takes and returns a ``Column``; they compose inside one
projection, so Catalyst keeps them in whole-stage code generation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters counted as white space when trimming and collapsing: ASCII
# white space plus the no-break space that office software inserts.
_WS = r"[\s ]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """NULL when the value is NULL, empty or only white space; else the value."""
    c = _col(c)
    return F.when(F.regexp_replace(c, _WS, "") == "", F.lit(None)).otherwise(c)


def strip(c) -> Column:
    """Trim white space (including no-break spaces) at both ends."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def clean_text(c) -> Column:
    """Trimmed text, blank becoming NULL."""
    return blank_to_null(strip(c))


def clean_code(c) -> Column:
    """Source code as matched against warehouse code maps: trimmed, upper-cased, blank to NULL."""
    return blank_to_null(F.upper(strip(c)))


def clean_currency(c) -> Column:
    """ISO currency: trimmed, upper-cased, the numeric code 810 read as RUB."""
    code = clean_code(c)
    return F.when(code == "810", F.lit("RUB")).otherwise(code)


def clean_email(c) -> Column:
    return blank_to_null(F.lower(strip(c)))


def phone_digits(c) -> Column:
    """Only the digits of a phone number; NULL when there are none."""
    d = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(d == "", F.lit(None)).otherwise(d)


def clean_phone(c) -> Column:
    """Digits only, with the domestic trunk prefix 8 of an 11-digit number replaced by 7."""
    d = phone_digits(c)
    return F.when((F.length(d) == 11) & d.startswith("8"), F.concat(F.lit("7"), F.substring(d, 2, 10))).otherwise(d)


def parse_flexible_date(c) -> Column:
    """A date written as YYYY-MM-DD or DD.MM.YYYY; blank, other layouts and
    impossible dates (31.02.1979) give NULL."""
    s = strip(c)
    iso = F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    dotted = F.when(s.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), F.try_to_date(s, "dd.MM.yyyy"))
    return F.coalesce(iso, dotted)


def income_text(c) -> Column:
    """Income text prepared for parsing: spaces removed, a trailing 'руб.' dropped, comma as decimal point."""
    s = F.regexp_replace(_col(c), _WS, "")
    s = F.regexp_replace(s, r"(?i)руб\.?$", "")
    return F.regexp_replace(s, ",", ".")


def parse_income(c) -> Column:
    """Monthly income as decimal(18,2); text that is not a plain number gives NULL."""
    s = income_text(c)
    return F.when(s.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), s.try_cast("decimal(18,2)"))


def income_is_bad(c) -> Column:
    """True when income text is present but not a number."""
    raw = _col(c)
    return blank_to_null(raw).isNotNull() & parse_income(raw).isNull()


def birth_date_is_bad(c) -> Column:
    raw = _col(c)
    return blank_to_null(raw).isNotNull() & parse_flexible_date(raw).isNull()


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC composition, vectorized over Arrow batches.

    Spark has no built-in Unicode normalization; this is the only Python in
    the cleaning path, and it is applied to party names and cities only.
    """
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def clean_name(c) -> Column:
    """Names and cities: Unicode NFC, trimmed, inner white-space runs made one space, case kept."""
    composed = nfc(_col(c))
    return blank_to_null(F.regexp_replace(strip(composed), rf"{_WS}+", " "))


def name_match_key(c) -> Column:
    """Key for comparing names: case, white-space runs and ё/е differences ignored."""
    s = F.lower(clean_name(c))
    return F.translate(s, "ё", "е")


def month_start(c) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def date_key(c) -> Column:
    """Integer yyyyMMdd key of a date or timestamp."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def round_money(c, scale: int = 2, precision: int = 38) -> Column:
    """Round half-up to ``scale`` places and store as decimal(precision, scale).

    Spark's ``round`` on decimals is HALF_UP, as money rules require.
    """
    return F.round(_col(c), scale).cast(f"decimal({precision},{scale})")

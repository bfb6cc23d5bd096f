"""Time arithmetic that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_micros(name: str) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ column, independent of the session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{name}`)")


def micros_between(start: str, end: str) -> Column:
    """Signed microseconds from column ``start`` to column ``end``."""
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)")


def hours_between(start: str, end: str) -> Column:
    """Signed hours from ``start`` to ``end`` at microsecond precision, as a double."""
    return micros_between(start, end).cast("double") / 3.6e9


def end_of_day(d: str | Column) -> Column:
    """The first instant after a date (exclusive upper bound of that day)."""
    col = F.col(d) if isinstance(d, str) else d
    return F.date_add(col, 1).cast("timestamp_ntz")

"""Scalar column helpers for text, keys and UTC times.

Times in case files are text in several shapes.  They are parsed with an
explicit zone and formatted by arithmetic on epoch values, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source time shapes, each parsed as UTC: ISO with milliseconds and 'Z',
# 'yyyy-MM-dd HH:mm:ss', ISO with a '+00:00' offset, and a bare date.
_ISO_MILLIS_Z = "yyyy-MM-dd'T'HH:mm:ss.SSSX"
_SPACE_SECONDS = "yyyy-MM-dd HH:mm:ssX"
_ISO_OFFSET = "yyyy-MM-dd'T'HH:mm:ssXXX"
_ISO_SECONDS_Z = "yyyy-MM-dd'T'HH:mm:ssX"

_ISO_MILLIS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
_SPACE_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_OFFSET_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}$"
_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}$"

_MS_PER_DAY = 86_400_000


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_key(*parts: Column | str) -> Column:
    """Parts joined by '|'; NULL when any part is NULL (unlike concat_ws)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit("|"))
        cols.append(col_or_name(p))
    return F.concat(*cols)


def is_present(c: Column | str) -> Column:
    """Trimmed value is neither NULL nor the text 'null'; '' counts as present."""
    t = F.trim(col_or_name(c))
    return F.coalesce(t.isNotNull() & (t != F.lit("null")), F.lit(False))


def trim_upper(c: Column | str) -> Column:
    return F.upper(F.trim(col_or_name(c)))


def none_label(c: Column | str, label: str = "(none)") -> Column:
    return F.coalesce(col_or_name(c), F.lit(label))


def strip_leading_zeros(c: Column | str) -> Column:
    """Trimmed text without leading zeros; all zeros become '0'."""
    return F.regexp_replace(F.trim(col_or_name(c)), r"^0+(?=.)", "")


def parse_utc(c: Column | str) -> Column:
    """Parse case-file time text as a UTC instant; NULL for other shapes, never an error."""
    s = col_or_name(c)
    return (
        F.when(s.rlike(_ISO_MILLIS_SHAPE), F.try_to_timestamp(s, F.lit(_ISO_MILLIS_Z)))
        .when(s.rlike(_SPACE_SHAPE), F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(_SPACE_SECONDS)))
        .when(s.rlike(_OFFSET_SHAPE), F.try_to_timestamp(s, F.lit(_ISO_OFFSET)))
        .when(s.rlike(_DATE_SHAPE), F.try_to_timestamp(F.concat(s, F.lit("T00:00:00Z")), F.lit(_ISO_SECONDS_Z)))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    millis = F.unix_millis(col_or_name(ts))
    return F.date_from_unix_date(F.floor(millis / F.lit(_MS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def iso_utc_text(ts: Column | str) -> Column:
    """Format an instant as 'yyyy-MM-ddTHH:mm:ss.SSSZ' in UTC with a 24-hour clock."""
    millis = F.unix_millis(col_or_name(ts))
    day = F.floor(millis / F.lit(_MS_PER_DAY))
    in_day = millis - day * F.lit(_MS_PER_DAY)

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.lit("T"),
        two(F.floor(in_day / 3_600_000)),
        F.lit(":"),
        two(F.floor(in_day / 60_000) % 60),
        F.lit(":"),
        two(F.floor(in_day / 1000) % 60),
        F.lit("."),
        F.lpad((in_day % 1000).cast("string"), 3, "0"),
        F.lit("Z"),
    )


def iso_timestamp(c: Column | str) -> Column:
    """Case-file time text re-written as UTC ISO-8601 with milliseconds; NULL if unparseable."""
    return iso_utc_text(parse_utc(c))


def hours_between(later: Column | str, earlier: Column | str) -> Column:
    """(later - earlier) in hours, as a double."""
    micros = F.unix_micros(col_or_name(later)) - F.unix_micros(col_or_name(earlier))
    return micros.cast("double") / F.lit(3_600_000_000.0)


def pluck(array: Column | str, path: str) -> Column:
    """One nested field taken from every element of an array of structs (NULL for NULL elements)."""
    return F.transform(col_or_name(array), lambda e: _nested(e, path))


def _nested(e: Column, path: str) -> Column:
    for part in path.split("."):
        e = e.getField(part)
    return e

"""Parsers that convert strings from API pages and CSV exports to typed values.

Spark's casts accept values that are invalid in the source data, such as 'NaN', '1e3' or a date
without a time. Each parser therefore validates the format first and returns null on a mismatch.
Leading and trailing spaces are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"^ *-?\d{1,9}(?:\.\d+)? *\z"
# yyyy-MM-ddTHH:mm:ss, optionally with milliseconds
_PAGE_TIME_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{3})? *\z"
# MM/dd/yyyy hh:mm:ss a
_EXPORT_TIME_PATTERN = (
    r"^ *\d\d/\d\d/(?!0000)\d{4} (?:0[1-9]|1[0-2]):\d\d:\d\d [AaPp][Mm] *\z"
)


def _trim_if_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(pattern), F.trim(text))


def _remove_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","), F.lit(""))


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.when(text != "", text)


def page_number(text: Column, number_type: str = "double") -> Column:
    """Parse a plain decimal such as '-18.4'."""
    return _trim_if_matches(text, _NUMBER_PATTERN).cast(number_type)


def page_time(text: Column) -> Column:
    """Parse an ISO timestamp without a time zone, such as '2023-05-09T00:40:07.000'."""
    return _trim_if_matches(text, _PAGE_TIME_PATTERN).try_cast("timestamp_ntz")


def export_number(text: Column, number_type: str = "double") -> Column:
    """Parse a decimal with optional thousands separators, such as '1,208.15'."""
    return page_number(_remove_commas(text), number_type)


def export_count(text: Column) -> Column:
    """Parse an export number and truncate toward zero, so '2', '2.0' and '2.9' all return 2."""
    return F.substring_index(
        _trim_if_matches(_remove_commas(text), _NUMBER_PATTERN), ".", 1
    ).cast("int")


def export_time(text: Column) -> Column:
    """A twelve-hour time such as '05/09/2023 12:40:07 AM', in which 12 AM is hour 0."""

    # Spark has no pattern-based TIMESTAMP_NTZ parser that tolerates invalid input, so reorder the
    # fields into ISO format and cast. Slicing bytes instead of characters cuts runtime by a third.
    def slice_bytes(position: int, length: int) -> Column:
        return F.substring(F.trim(text).cast("binary"), position, length)

    iso = F.concat(
        slice_bytes(7, 4),
        F.lit(b"-"),
        slice_bytes(1, 2),
        F.lit(b"-"),
        slice_bytes(4, 2),
        slice_bytes(11, 9),
    )
    unadjusted = iso.cast("string").try_cast("timestamp_ntz")
    am_pm_offset = slice_bytes(21, 1).isin(b"P", b"p").cast("int") - (
        slice_bytes(12, 2) == b"12"
    ).cast("int")
    return F.when(
        text.rlike(_EXPORT_TIME_PATTERN),
        unadjusted + am_pm_offset * F.expr("INTERVAL 12 HOUR"),
    )


def is_malformed(text: Column, parsed: Column) -> Column:
    """Check whether a non-null value failed to parse. Never returns null."""
    return text.isNotNull() & parsed.isNull()


def fail_if_malformed(text: Column, parsed: Column, field: str) -> Column:
    """Return `parsed`, failing the query if a non-null value could not be parsed."""
    message = F.concat(F.lit(f"malformed {field}: '"), text, F.lit("'"))
    return F.coalesce(parsed, F.when(text.isNotNull(), F.raise_error(message)))

"""Detect and parse the date formats that planners enter manually.

Parsing uses regular expressions and a plain cast, so results are independent of the session time
zone and parser policy, and malformed values cannot fail a task.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from merchfeed.functions.text import empty_as_null

MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

# Pattern and full length of each supported format: `05-APR-24` and `04/05/2024`.
DASHED_DATE_PATTERN = r"\A *[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2} *\z"
DASHED_LENGTH = 9
SLASHED_DATE_PATTERN = r"\A *[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4} *\z"
SLASHED_LENGTH = 10


def looks_like_dashed_date(text: Column) -> Column:
    """Check whether the text resembles `05-APR-24`. Also matches non-dates such as `S-M-L`."""
    dash_count = F.length(text) - F.length(F.replace(text, F.lit("-")))
    return (F.length(text) <= DASHED_LENGTH) & (dash_count == 2)


def parse_dashed_date(text: Column) -> Column:
    """Convert a date like `05-APR-24` to an ISO date string, assuming years 2000 to 2099."""
    day, month_name, year = _parts(text, "-")
    month = F.find_in_set(F.upper(month_name), F.lit(",".join(MONTHS))).cast("string")
    return F.when(
        text.rlike(DASHED_DATE_PATTERN),
        _format_iso_date(F.concat(F.lit("20"), year), month, day),
    )


def looks_like_slashed_date(text: Column) -> Column:
    """Check whether the text has a slash in its first four characters, as in `4/5/2024`."""
    return F.instr(text, "/").between(1, 4)


def strip_time_of_day(text: Column) -> Column:
    """The date part of `4/5/2024, 1:02:03 PM`; null for a long text with nothing before a comma."""
    before_comma = empty_as_null(F.substring_index(text, ",", 1))
    return F.when(F.length(text) <= SLASHED_LENGTH, text).when(
        text.contains(","), before_comma
    )


def parse_slashed_date(text: Column) -> Column:
    """Convert a date in `M/d/yyyy` format to an ISO date string."""
    month, day, year = _parts(text, "/")
    return F.when(text.rlike(SLASHED_DATE_PATTERN), _format_iso_date(year, month, day))


def is_valid_date(iso_date: Column) -> Column:
    """Check whether an ISO date string is a valid Gregorian date."""
    return iso_date.try_cast("date").isNotNull()


def _parts(text: Column, separator: str) -> tuple[Column, Column, Column]:
    trimmed_text = F.trim(text)
    middle = F.substring_index(
        F.substring_index(trimmed_text, separator, 2), separator, -1
    )
    return (
        F.substring_index(trimmed_text, separator, 1),
        middle,
        F.substring_index(trimmed_text, separator, -1),
    )


def _format_iso_date(year: Column, month: Column, day: Column) -> Column:
    return F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))

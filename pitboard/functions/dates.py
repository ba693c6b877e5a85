"""Strict date parsing for string columns. Values must match a format exactly, and invalid ones never fail a job.

Spark's built-in parser is avoided because what it accepts, and whether it raises, depends on session settings.

A format consists of the following fields, non-letter characters, and letters in single quotes:

==================  =========================================================
``yyyy``            four-digit year, starting at 0001
``MM``, ``M``       two-digit month; one- or two-digit month
``MMM``, ``MMMM``   short month name (Jan); full month name (January)
``dd``, ``d``       two-digit day; one- or two-digit day
``HH``, ``H``       two-digit hour; one- or two-digit hour (0 to 23)
``mm``, ``ss``      minutes; seconds (like hours, validated but discarded)
==================  =========================================================
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_FORMAT = "yyyy-MM-dd"

# Default candidates for date format inference. Ties on match count go to the format listed first.
COMMON_FORMATS = (
    ISO_FORMAT,
    "yyyy-MM-dd HH:mm:ss",
    "M/d/yyyy",
    "d/M/yyyy",
    "d MMM yyyy",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy/M/d",
    "yyyyMMdd",
    "d.M.yyyy",
    "d-MMM-yyyy",
    "d MMMM yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
)

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_NAMES = {"MMM": [month[:3] for month in _MONTHS], "MMMM": _MONTHS}
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    **{field: "|".join(names) for field, names in _MONTH_NAMES.items()},
    **dict.fromkeys(["MM", "dd"], "[0-9]{2}"),
    **dict.fromkeys(["M", "d"], "[0-9]{1,2}"),
    "HH": "[01][0-9]|2[0-3]",
    "H": "[01]?[0-9]|2[0-3]",
    **dict.fromkeys(["mm", "ss"], "[0-5][0-9]"),
}


class _Shape(NamedTuple):
    """The regex for a date format, with one capture group per entry in ``fields``, in the same order."""

    pattern: str
    fields: list[str]

    @classmethod
    def of(cls, date_format: str) -> "_Shape":
        pattern, fields = "", []
        for quoted, field, _, literal in re.findall(
            r"'([^']+)'|(([A-Za-z])\3*)|(.)", date_format, re.DOTALL
        ):
            if field and field not in _FIELD_PATTERNS:
                raise ValueError(
                    f"the date format '{date_format}' has the unknown field '{field}'"
                )
            pattern += (
                f"({_FIELD_PATTERNS[field]})" if field else re.escape(quoted or literal)
            )
            fields += [field] if field else []
        letters = {field[0] for field in fields}
        if len(letters) < len(fields) or not letters >= set("yMd"):
            raise ValueError(
                f"the date format '{date_format}' must have a year, a month and a day, and nothing twice"
            )
        return cls(rf"\A{pattern}\z", fields)


def validate_date_format(date_format: str) -> None:
    """Raise ValueError if the date format is invalid or unsupported."""
    _Shape.of(date_format)


def iso_date(cell: str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format."""
    return parse_date_strict(cell, ISO_FORMAT)


def parse_date_strict(cell: str, date_format: str) -> Column:
    """Parse a date, returning null unless the entire untrimmed value matches the format using ASCII digits."""
    text, (pattern, fields) = F.col(f"`{cell}`"), _Shape.of(date_format)
    year_group, month_group, day_group = (
        [field[0] for field in fields].index(letter) + 1 for letter in "yMd"
    )
    replacement = F.lit(f"${year_group}-${month_group}-${day_group}")
    if month_names := _MONTH_NAMES.get(fields[month_group - 1]):
        month_number = F.find_in_set(
            F.regexp_extract(text, pattern, month_group), F.lit(",".join(month_names))
        )
        replacement = F.concat(
            F.lit(f"${year_group}-"),
            month_number.cast("string"),
            F.lit(f"-${day_group}"),
        )
    iso_text = (
        text
        if date_format == ISO_FORMAT
        else F.regexp_replace(text, F.lit(pattern), replacement)
    )
    return F.when(text.rlike(pattern), iso_text.try_cast("date"))


def parse_date_with_formats(cell: str, date_formats: Sequence[str]) -> Column:
    """Parse a date using the first matching format."""
    return F.coalesce(
        *(parse_date_strict(cell, date_format) for date_format in date_formats)
    )

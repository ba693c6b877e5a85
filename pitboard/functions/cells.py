"""Parse raw string columns. Unparseable values become null and never fail a job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Null marker used in database exports.
MISSING_MARKER = "\\N"

# Null tokens written by spreadsheets and DataFrame libraries, matched against the entire value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's casts are too lenient (they accept "1d" or "NaN"), so values are validated with a regex first.
_NUMBER_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_DURATION_PATTERN = r"[0-9]{1,2}(?::[0-5][0-9]){0,2}\.[0-9]{3}\z"


def has_missing_marker(cell: str) -> Column:
    """Return whether the value contains the missing-value marker."""
    return F.expr(f"contains(`{cell}`, r'{MISSING_MARKER}')")


def unmarked(cell: str) -> Column:
    """Return the value unchanged, or null if it contains the missing-value marker."""
    return F.expr(f"if(contains(`{cell}`, r'{MISSING_MARKER}'), NULL, `{cell}`)")


def nullify_missing_markers(df: DataFrame) -> DataFrame:
    """Set string values that contain the missing-value marker to null."""
    return df.withColumns(
        {name: unmarked(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def nullify_missing_tokens(df: DataFrame) -> DataFrame:
    """Set string values that are empty or exactly match a common missing-value token to null."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    return df.withColumns(
        {
            name: F.expr(f"if(`{name}` IN ({tokens}), NULL, `{name}`)")
            for name in string_cols
        }
    )


def number(cell: str) -> Column:
    """Parse the entire decimal string as a finite double, ignoring leading and trailing spaces."""
    quoted_col = f"`{cell}`"
    cast_expr = f"try_cast({quoted_col} AS double)"
    # Fast path: nearly every value is a short integer or the marker, and those checks are far cheaper than the regex.
    return F.expr(f"""CASE
        WHEN {quoted_col} IN ('', r'{MISSING_MARKER}') THEN NULL
        WHEN octet_length({quoted_col}) < 10 AND btrim({quoted_col}, '0123456789') = '' THEN double(try_cast({quoted_col} AS int))
        WHEN {quoted_col} RLIKE r'{_NUMBER_PATTERN}' THEN if(abs({cast_expr}) < double('Infinity'), {cast_expr}, NULL)
    END""")


def number_or_zero(cell: str) -> Column:
    """Parse a number, defaulting to zero. Intended for metrics such as points and wins, where missing means zero."""
    return F.coalesce(number(cell), F.lit(0.0))


def is_whole_number(value: Column) -> Column:
    """Return whether a number has no fractional part."""
    return value == F.rint(value)


def duration_ms(cell: str) -> Column:
    """Parse ``s.mmm``, ``m:ss.mmm`` or ``h:mm:ss.mmm`` into milliseconds."""
    return _parse_time_ms(cell, r"\A" + _DURATION_PATTERN)


def gap_ms(cell: str) -> Column:
    """Parse a gap to the winner (a plus sign followed by a duration) into milliseconds."""
    return _parse_time_ms(cell, r"\A\+" + _DURATION_PATTERN)


def _parse_time_ms(cell: str, pattern: str) -> Column:
    # All fields except the first are fixed-width, so stripping the separators gives hhmmssmmm.
    digits = f"try_cast(replace(replace(`{cell}`, ':'), '.') AS bigint)"
    total_ms = f"{digits} % 100000 + {digits} DIV 100000 % 100 * 60000 + {digits} DIV 10000000 * 3600000"
    return F.expr(f"if(`{cell}` RLIKE r'{pattern}', {total_ms}, NULL)")

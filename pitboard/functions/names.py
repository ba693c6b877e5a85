"""Format person names for display and normalise them for matching."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(forename: str, surname: str) -> Column:
    """Concatenate forename and surname with a space. Return null if either is null."""
    return F.concat(forename, F.lit(" "), surname)


def match_name(name: str) -> Column:
    """Normalise a name to lowercase Unicode NFC, trimming and collapsing spaces. Accents are preserved."""

    # Spark has no built-in Unicode normalisation. The UDF is defined locally so that it is pickled by
    # value and executors do not need the package installed.
    @F.pandas_udf("string")
    def normalize_names(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFC").str.lower()

    return normalize_names(F.regexp_replace(F.trim(name), " {2,}", " "))

"""Lookup from nationalities to the ISO country codes used in map charts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English demonyms in alphabetical order, with their ISO 3166-1 alpha-3 codes.
COUNTRY_CODES = {
    "American": "USA",
    "American-Italian": "USA",
    "Argentine": "ARG",
    "Australian": "AUS",
    "Austrian": "AUT",
    "Belgian": "BEL",
    "Brazilian": "BRA",
    "British": "GBR",
    "Canadian": "CAN",
    "Chilean": "CHL",
    "Chinese": "CHN",
    "Colombian": "COL",
    "Czech": "CZE",
    "Danish": "DNK",
    "Dutch": "NLD",
    "East German": "DEU",
    "Finnish": "FIN",
    "French": "FRA",
    "German": "DEU",
    "Hungarian": "HUN",
    "Indian": "IND",
    "Indonesian": "IDN",
    "Irish": "IRL",
    "Italian": "ITA",
    "Japanese": "JPN",
    "Korean": "KOR",
    "Liechtensteiner": "LIE",
    "Malaysian": "MYS",
    "Mexican": "MEX",
    "Monegasque": "MCO",
    "New Zealander": "NZL",
    "Polish": "POL",
    "Portuguese": "PRT",
    "Rhodesian": "ZWE",
    "Russian": "RUS",
    "Singaporean": "SGP",
    "South African": "ZAF",
    "Spanish": "ESP",
    "Swedish": "SWE",
    "Swiss": "CHE",
    "Thai": "THA",
    "Uruguayan": "URY",
    "Venezuelan": "VEN",
    "Zimbabwean": "ZWE",
}


def country_code(nationality: str) -> Column:
    """Return the country code for a nationality, or null if unknown. Matching is case- and whitespace-sensitive."""
    map_entries = ", ".join(
        f"'{demonym}', '{code}'" for demonym, code in COUNTRY_CODES.items()
    )
    return F.try_element_at(F.expr(f"map({map_entries})"), nationality)

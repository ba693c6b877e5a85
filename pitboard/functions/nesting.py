"""Aggregate long-format rows into nested arrays and maps. Intended for groups of bounded size."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def collect_sorted_structs(*fields: str | Column) -> Column:
    """Aggregate a group's rows into an array of structs, sorted by their fields from left to right."""
    return F.sort_array(F.collect_list(F.struct(*fields)))


def collect_sorted_map(key: str | Column, value: str | Column) -> Column:
    """Aggregate a group's rows into a map sorted by key. Keys must be unique and non-null."""
    return F.map_from_entries(collect_sorted_structs(key, value))


def select_struct_fields(structs: Column, *fields: str) -> Column:
    """Select the given fields, in order, from each struct in an array."""
    return F.transform(
        structs,
        lambda struct: F.struct(*(struct[field].alias(field) for field in fields)),
    )

"""An exact edit-distance self-join that avoids all-pairs comparison in large groups.

Follows the partition scheme of Pass-Join (Li, Deng, Wang and Feng, VLDB 2011). The shorter string of a
pair is split into segments. Each edit affects at most one segment, so deleting the edited segments from
both strings leaves the same deletion signature. Only strings that share a signature become candidates.
A signature covers most of a string, so a common first word is not enough to produce a candidate pair.
"""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitboard.config import PAIR_LIMIT
from pitboard.operators.pairs import generate_small_group_pairs, generate_group_pairs
from pitboard.operators.skew import split_by_size

# Unedited segments per signature. Higher values are more selective but need more signatures per string.
_INTACT_SEGMENTS = 3


def find_similar_pairs(
    df: DataFrame, keys: Sequence[str], member: str, text_col: str, max_edits: int
) -> DataFrame:
    """Return all pairs of members in each group whose strings are at most ``max_edits`` edits apart.

    The result has the keys, ``member_a`` < ``member_b`` and ``edits``, the Levenshtein distance in code
    points. Small groups are compared directly. Reads the input more than once.
    """
    df = df.selectExpr(*keys, f"{member} AS member", f"{text_col} AS text")
    small_groups, large_groups = split_by_size(
        df, keys, PAIR_LIMIT.get(df.sparkSession)
    )
    distances = generate_small_group_pairs(small_groups, keys, "member").selectExpr(
        *keys,
        "a.member AS member_a",
        "b.member AS member_b",
        f"levenshtein(a.text, b.text, {max_edits}) AS edits",
    )
    matches = distances.filter("edits >= 0")
    return (
        matches
        if large_groups is None
        else matches.unionByName(
            _search(large_groups.drop("group_size"), keys, max_edits)
        )
    )


def _search(df: DataFrame, keys: Sequence[str], max_edits: int) -> DataFrame:
    """Find similar pairs in large groups, deduplicating strings so that each is searched for only once."""
    exact_matches = generate_group_pairs(df, [*keys, "text"], "member").selectExpr(
        *keys, "a.member AS member_a", "b.member AS member_b", "0 AS edits"
    )
    if max_edits == 0:
        return exact_matches
    fuzzy_matches = _find_similar_texts(df.drop("member").distinct(), keys, max_edits)
    for side in ("shorter", "longer"):
        fuzzy_matches = fuzzy_matches.join(
            df.withColumnsRenamed({"text": side, "member": f"{side}_member"}),
            [*keys, side],
        )
    members_sql = "shorter_member, longer_member"
    return exact_matches.unionByName(
        fuzzy_matches.selectExpr(
            *keys,
            f"least({members_sql}) AS member_a",
            f"greatest({members_sql}) AS member_b",
            "edits",
        )
    )


def _find_similar_texts(
    texts: DataFrame, keys: Sequence[str], max_edits: int
) -> DataFrame:
    # Only hashes go through the large shuffle. A collision just adds a candidate, which is verified below.
    texts = texts.withColumn("text_hash", F.xxhash64(*keys, "text"))
    length_deltas = [
        deltas
        for deltas in product(range(-max_edits, max_edits + 1), repeat=max_edits)
        if sum(map(abs, deltas)) <= max_edits and sum(deltas) >= 0
    ]
    shorter = _build_deletion_signatures(
        texts, keys, [(0,) * max_edits]
    ).withColumnRenamed("text_hash", "shorter_hash")
    longer = _build_deletion_signatures(texts, keys, length_deltas).withColumnRenamed(
        "text_hash", "longer_hash"
    )
    candidates = (
        longer.join(shorter.hint("shuffle_hash"), "remainder")
        .drop("remainder")
        .distinct()
    )

    def alias_texts(side: str) -> DataFrame:
        return texts.withColumnsRenamed({"text": side, "text_hash": f"{side}_hash"})

    return (
        candidates.join(alias_texts("shorter"), "shorter_hash")
        .join(alias_texts("longer"), [*keys, "longer_hash"])
        .filter(
            "length(shorter) < length(longer) OR (length(shorter) = length(longer) AND shorter < longer)"
        )
        .selectExpr(
            *keys,
            "shorter",
            "longer",
            f"levenshtein(shorter, longer, {max_edits}) AS edits",
        )
        .filter("edits >= 0")
    )


def _build_deletion_signatures(
    texts: DataFrame, keys: Sequence[str], length_deltas: Sequence[tuple[int, ...]]
) -> DataFrame:
    """Hash the unedited parts of each string, for every combination of edited segments and their length changes."""
    edit_indices = range(len(length_deltas[0]))
    segment_count = len(edit_indices) + _INTACT_SEGMENTS
    patterns = [
        (*edited, *deltas)
        for edited in combinations(range(segment_count), len(edit_indices))
        for deltas in length_deltas
    ]
    pattern_cols = [f"damaged_{i}" for i in edit_indices] + [
        f"growth_{i}" for i in edit_indices
    ]
    patterns_sql = ", ".join(
        f"struct({', '.join(map(str, pattern))})" for pattern in patterns
    )
    texts = texts.selectExpr(
        "*",
        "length(text) AS size",
        f"inline(array({patterns_sql})) AS ({', '.join(pattern_cols)})",
    )
    # Segment boundaries are based on the string's length before the edits.
    texts = texts.withColumn(
        "size", F.expr(" - ".join(["size", *(f"growth_{i}" for i in edit_indices)]))
    )

    substrings, start, shift = [], "0", "0"
    for i in edit_indices:
        substrings.append(
            f"substring(text, 1 + {start} + {shift}, int(damaged_{i} * size DIV {segment_count}) - {start})"
        )
        start = f"int((damaged_{i} + 1) * size DIV {segment_count})"
        shift = f"{shift} + growth_{i}"
    substrings.append(f"substring(text, 1 + {start} + {shift})")
    hash_inputs = [*keys, "size", *(f"damaged_{i}" for i in edit_indices), *substrings]
    return texts.filter("size >= 0").selectExpr(
        "text_hash", f"xxhash64({', '.join(hash_inputs)}) AS remainder"
    )

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from pitboard.config import BROADCAST_LIMIT
from pitboard.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    exact_duplicate_report,
    find_exact_duplicates,
)
from tests.llm.support import to_multiset, row, sha256, table


def brute_force_dedup(rows, previous_rows=()):
    groups = defaultdict(list)
    for doc_id, text, *_ in [*previous_rows, *rows]:
        groups[text or ""].append(doc_id)
    keep_ids = {
        text: max((id_ for id_ in ids if id_ is not None), default=None)
        for text, ids in groups.items()
    }
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    return to_multiset(
        [
            (
                doc_id,
                keep_ids[text],
                len(groups[text]),
                doc_id == keep_ids[text],
                sha256(text),
            )
            for doc_id, text in texts
        ]
    )


def test_groups_match_brute_force(spark, corpus):
    actual = to_multiset(exact_duplicate_report(spark, corpus.folder))
    assert (
        actual
        == brute_force_dedup(corpus.rows)
        == corpus.by_sql(exact_duplicate_report)
    )


def test_keeps_one_row_per_text(corpus):
    deduped_df = drop_exact_duplicates(corpus.docs)
    assert deduped_df.columns == corpus.docs.columns
    expected = {
        (keep_id, digest) for _, keep_id, _, _, digest in brute_force_dedup(corpus.rows)
    }
    assert to_multiset(
        [(r.doc_id, sha256(r.text or "")) for r in deduped_df.collect()]
    ) == to_multiset(list(expected))


def test_chains_hash_collisions_and_counts_hot_key_exactly(any_spark, tmp_path):
    rows = [row(i, "hot" if i % 3 == 0 else f"text {i % 100}") for i in range(300)]
    index = HashIndex.open(any_spark, str(tmp_path), bucket_bytes=1, key_bits=6)
    assert to_multiset(
        find_exact_duplicates(table(any_spark, rows), index)
    ) == brute_force_dedup(rows)
    assert (
        HashIndex.open(any_spark, str(tmp_path)).entries().filter("link > 1").count()
        > 20
    )


@pytest.mark.parametrize("key_bits", [60, 2], ids=["alone", "chained"])
def test_hot_key_is_spread_across_partitions_when_duplicates_exceed_broadcast_limit(
    spark, key_bits
):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT.key, "30")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    rows = [row(i, "hot" if i % 3 == 0 else f"text {i % 50}") for i in range(3000)]
    index = HashIndex.open(session, key_bits=key_bits)
    actual = (
        find_exact_duplicates(table(session, rows), index)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert to_multiset([r[:-1] for r in actual]) == brute_force_dedup(rows)
    assert (
        max(to_multiset([(r.task,) for r in actual if r.group_size == 1000]).values())
        < 400
    )


def test_inserts_split_overflowing_buckets_without_rewriting_untouched_buckets(
    spark, tmp_path
):
    batches = [
        [row(i, f"text {i:05}") for i in range(100)],
        [row(1000 + i, f"text {i:05}") for i in range(50, 900)],
        [row(5000, "text 00007")],
    ]
    previous_rows, depths = [], []
    for rows in batches:
        index = HashIndex.open(spark, str(tmp_path), bucket_bytes=400)
        assert to_multiset(
            find_exact_duplicates(table(spark, rows), index)
        ) == brute_force_dedup(rows, previous_rows)
        previous_rows += rows
        depths.append(HashIndex.open(spark, str(tmp_path)).depth)

    index = HashIndex.open(spark, str(tmp_path))
    assert 0 < depths[0] < depths[1] == depths[2]
    directory = index.directory().collect()
    entries = index.entries().collect()
    assert sorted(r.slot for r in directory) == list(range(2**index.depth))
    assert len({r.bucket for r in directory if r.generation == 3}) == 1
    assert (
        len(entries) == 900
        and max(to_multiset([(entry.bucket,) for entry in entries]).values()) <= 40
    )
    bucket_by_slot = {r.slot: r.bucket for r in directory}
    assert all(
        bucket_by_slot[entry.key >> 60 - index.depth] == entry.bucket
        for entry in entries
    )

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from pitboard.sources.workspace import run_concurrently, session_folder, stage
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    row,
    sha256,
    table,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark):
    texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(100, 140)}
    rows = [
        row(doc_id, text, "rare" if doc_id == 139 else "web")
        for doc_id, text in texts.items()
    ]
    # Add a deliberately low-quality text, an exact duplicate and a near-duplicate.
    rows += [
        row(200, "buy now " * 50),
        row(201, texts[100]),
        row(202, texts[101] + " and more"),
        *make_edge_case_rows(),
    ]
    docs, ids = with_conflicting_columns(table(spark, rows)), {}
    columns = docs.columns
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, "unused"))
        ids[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())

    assert ids["quality_rules"] == Counter(
        [*texts, 201, 202, 1, 2, 2, 6, 7, 7, None, None, 2**62]
    )
    assert ids["quality_rules"] - ids["exact_dedup"] == Counter([100, 1, 2, None])
    assert ids["exact_dedup"] - ids["near_dedup"] == Counter([202])
    assert (
        set(ids["source_mix"]) <= set(ids["near_dedup"]) and ids["source_mix"][139] == 3
    )
    assert ids["byte_bpe"] == ids["source_mix"]
    input_digests = {(doc_id, sha256(text or "")) for doc_id, text, *_ in rows}
    assert all(
        (r.doc_id, r.decoded_sha256) in input_digests and r.n_tokens
        for r in docs.collect()
    )


@pytest.mark.parametrize("corpus", ["empty"], indirect=True)
def test_empty_corpus_returns_no_rows_and_cleans_up_intermediate_tables(spark, corpus):
    scratch_dir = Path(session_folder(spark).removeprefix("file:"))
    existing_markers = set(scratch_dir.rglob("_SUCCESS"))
    result_df = corpus_pipeline.run(spark, corpus.folder)
    assert len(set(scratch_dir.rglob("_SUCCESS")) - existing_markers) == 1
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "decoded_sha256"]
        and result_df.isEmpty()
    )


def test_each_stage_handles_raw_edge_case_rows(spark):
    docs = stage(with_conflicting_columns(table(spark, make_edge_case_rows())))
    stages = dict(corpus_pipeline.STAGES)
    results = run_concurrently(
        spark, lambda name: stages[name](spark, docs, "unused").collect(), stages
    )
    ids = {name: Counter(r.doc_id for r in rows) for name, rows in results.items()}
    input_ids = Counter(doc_id for doc_id, *_ in make_edge_case_rows())

    assert input_ids - ids["quality_rules"] == Counter([3, 4, 5, None, -8, 9, 10])
    assert input_ids - ids["exact_dedup"] == Counter([1, 2, 3, None, None])
    assert input_ids - ids["near_dedup"] == Counter([2, 2, None])
    assert ids["source_mix"] and not ids["source_mix"].keys() & {3, 4, 5}
    assert ids["byte_bpe"] == input_ids
    assert all(
        set(rows) <= set(docs.collect())
        for name, rows in results.items()
        if name != "byte_bpe"
    )

import math
import os
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pitboard.llm.quality_classifier import (
    compute_document_statistics,
    quality_score_report,
    train_quality_classifier,
)
from pitboard.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    row,
    table,
    with_conflicting_columns,
    words,
)
from tests.support.tables import Dataset

LABELS_SCHEMA = "doc_id long, quality int"


def _compute_reference_statistics(text):
    def log_odds(count, total):
        return math.log((count + 0.5) / (total - count + 0.5))

    def duplicate_log_odds(items):
        return log_odds(len(items) - len(set(items)), len(items))

    def char_log_odds(charset):
        return log_odds(
            sum(character in charset for character in text), len(text.encode())
        )

    tokens = words(text)
    sizes = [len(word.encode()) for word in tokens]
    punctuation = set(".,;:?'\"()-")
    values = {
        "words": math.log(1 + len(tokens)),
        "word_length": math.log((sum(sizes) + 1) / (len(tokens) + 1)),
        "short_words": log_odds(sum(size <= 3 for size in sizes), len(tokens)),
        "long_words": log_odds(sum(size > 24 for size in sizes), len(tokens)),
        "capitals": char_log_odds(string.ascii_uppercase),
        "digits": char_log_odds(string.digits),
        "punctuation": char_log_odds(punctuation),
        "symbols": char_log_odds(set(string.punctuation) - punctuation),
        "line_breaks": char_log_odds("\n"),
        "repeated_words": duplicate_log_odds(tokens),
        "commonest_word": log_odds(
            max(Counter(tokens).values(), default=0), len(tokens)
        ),
        "repeated_phrases": duplicate_log_odds(
            [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
        ),
        "repeated_lines": duplicate_log_odds(
            [tuple(words(line)) for line in text.split("\n") if words(line)]
        ),
    }
    return [values[name] for name in STATISTICS]


def _compute_reference_scores(features, labels, pooling=0.5, shrinkage=0.05):
    classes = [features[labels == label] for label in (0, 1)]
    class_covariances = [np.cov(samples.T, bias=True) for samples in classes]
    pooled_covariance = np.average(
        class_covariances, axis=0, weights=list(map(len, classes))
    )
    log_joint = []
    for samples, covariance in zip(classes, class_covariances):
        covariance = (1 - pooling) * covariance + pooling * pooled_covariance
        covariance = (1 - shrinkage) * covariance + np.diag(
            shrinkage * covariance.diagonal() + 1e-4
        )
        deviations = features - samples.mean(axis=0)
        squared_distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(
            axis=1
        )
        log_joint.append(
            math.log(len(samples) + 1)
            - (squared_distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def _run_report(spark, folder, rows, labels):
    docs = with_conflicting_columns(table(spark, rows))
    docs.select(
        "*", *(F.lit(0).alias(name) for name in ("quality", "score", "statistics"))
    ).write.parquet(f"{folder}/documents.parquet")
    with_conflicting_columns(
        spark.createDataFrame(labels, LABELS_SCHEMA).coalesce(1)
    ).write.parquet(f"{folder}/labels.parquet")
    return quality_score_report(spark, str(folder))


def _is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_statistics_match_reference_for_single_and_batched_texts():
    texts = [text or "" for _, text, *_ in make_edge_case_rows()]
    texts += ["a b\na  b\r\n\nb a\n", "a b c d e " * 3, "a b c", "d e", "#1"]
    expected = list(map(_compute_reference_statistics, texts))
    np.testing.assert_allclose(
        compute_text_statistics(pa.array(texts)), expected, atol=1e-12
    )
    np.testing.assert_allclose(
        [compute_text_statistics(pa.array([text]))[0] for text in texts],
        expected,
        atol=1e-12,
    )


def test_per_class_recall_on_held_out_documents(spark):
    sample = Dataset(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")
    labels = {r["doc_id"]: r["quality"] for r in sample.raw("labels")}
    report = sample.run(quality_score_report)
    assert len(report) == len(sample.raw("documents"))
    confusion_matrix = Counter(
        (labels.get(r["doc_id"]), r["predicted"]) for r in report if r["held_out"]
    )
    assert (
        confusion_matrix[0, 0] / (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0.95
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.98
    )


def test_scores_match_reference_on_edge_cases_and_ignore_held_out_labels(
    strained_spark, tmp_path
):
    # The classes overlap on purpose, so that scores do not saturate at 0 or 1.
    rows = [row(100 + i, generate_text(i, 30 + i)) for i in range(120)]
    true_labels = {doc_id: int(doc_id % 3 > 0) for doc_id, *_ in rows}
    labels = [
        *true_labels.items(),
        *list(true_labels.items())[:9],
        (None, 0),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    rows += make_edge_case_rows()
    train_labels = np.array(
        [
            -1 if _is_held_out(doc_id) else true_labels.get(doc_id, -1)
            for doc_id, *_ in rows
        ]
    )
    scores = _compute_reference_scores(
        np.array([_compute_reference_statistics(text or "") for _, text, *_ in rows]),
        train_labels,
    )

    report = sorted(
        (str(r.doc_id), *r[1:])
        for r in _run_report(strained_spark, tmp_path, rows, labels).collect()
    )
    expected = sorted(
        (str(id_), _is_held_out(id_), score, int(score >= 0.3))
        for (id_, *_), score in zip(rows, scores)
    )
    assert report == [pytest.approx(r, abs=1e-7) for r in expected]
    assert sum(0.05 < score < 0.95 for score in scores) > 50


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4), ([(1, 0), (2, 1)], 1 / 2)],
)
def test_uninformative_training_data_yields_smoothed_prior(spark, labels, score):
    statistics = compute_document_statistics(
        table(spark, [row(1, "the same"), row(2, "the same"), row(3, None)])
    )
    classifier = train_quality_classifier(
        statistics, spark.createDataFrame(labels, LABELS_SCHEMA).coalesce(1)
    )
    assert [r.score for r in classifier.score(statistics).collect()] == pytest.approx(
        [score] * 3
    )


def test_empty_tables_return_no_rows(spark, tmp_path):
    report = _run_report(spark, tmp_path, [], [])
    assert (
        report.schema.simpleString()
        == "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    assert report.isEmpty()

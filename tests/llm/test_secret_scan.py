"""All credentials in these tests are synthetic, built from random characters."""

import random
import string

import pytest
from pyspark.sql import functions as F

from pitboard.llm.secret_scan import (
    DICTIONARY,
    find_candidates,
    scan_for_secrets,
    secret_report,
    train_secret_filter,
)
from tests.llm.plain_secrets import (
    find_reference_candidates,
    extract_reference_features,
)
from tests.llm.support import to_multiset, generate_text, row, sha256, table


def line(seed):
    """Build a row with a secret (even seeds) or a false positive that differs in one feature group (odd seeds)."""
    rng = random.Random(seed)
    token = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    true_positives = [(f'token = "{token}"', "src/app.py"), (f"Bearer {token}", None)]
    false_positives = [
        (f'token = "{token}"', "tests/fixtures.py"),
        (f"checksum {token}", None),
        (f'token = "{"x" * len(token)}"', "src/app.py"),
        ('token = "InsertYourAccessToken1Here"', "src/app.py"),
    ]
    text, path = rng.choice(false_positives if seed % 2 else true_positives)
    return row(seed, f"{generate_text(seed, 3)} {text} {generate_text(-seed, 3)}", path)


@pytest.fixture(scope="module")
def findings(spark):
    return find_candidates(table(spark, list(map(line, range(400))))).withColumn(
        "is_secret", F.col("doc_id") % 2 == 0
    )


@pytest.fixture(scope="module")
def model(findings):
    return train_secret_filter(findings)


def test_random_forest_accuracy_on_held_out_findings(spark, model):
    predictions = scan_for_secrets(
        table(spark, list(map(line, range(1000, 1300)))), model
    ).collect()
    assert len(predictions) == 300
    assert sum(r.is_secret == (r.doc_id % 2 == 0) for r in predictions) >= 294


def assert_matches_reference_scan(predictions, rows):
    actual = [(r.doc_id, r.rule, r.start, r.end, r.value_sha256) for r in predictions]
    expected = [
        (doc_id, rule, start, end, sha256(text[start:end]))
        for doc_id, text, *_ in rows
        for rule, start, end in find_reference_candidates(text or "")
    ]
    assert to_multiset(actual) == to_multiset(expected) and all(
        0 <= r.probability <= 1 for r in predictions
    )


def test_findings_match_regex_free_reference_scan(corpus, model):
    assert_matches_reference_scan(
        scan_for_secrets(corpus.docs, model).collect(), corpus.rows
    )


def test_spans_and_features_match_reference_on_random_fragments(
    spark, findings, model, tmp_path
):
    rng = random.Random(1)
    fragments = [
        "-----BEGIN EC PRIVATE KEY-----",
        "AKIA",
        "Q7" * 8,
        "ghp_",
        "xoxb-",
        "eyJ",
        "aB3dE5fG7h",
        "://me:",
    ]
    fragments += [
        "@",
        ".",
        "Password",
        "key",
        "TestToken",
        '"',
        " = ",
        ":",
        "==",
        " ",
        " ",
        "\n",
        "é",
        "f(x)",
        "_",
        "/",
    ]
    rows = [
        row(i, "".join(rng.choices(fragments, k=25)), "src/App.py") for i in range(1500)
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    predictions = secret_report(spark, str(tmp_path), findings).collect()
    assert len({r.rule for r in predictions}) == 7
    assert_matches_reference_scan(predictions, rows)

    for r in model.transform(find_candidates(table(spark, rows[:300]))).collect():
        numeric_features, context_words = extract_reference_features(
            rows[r.doc_id][1], r.rule, r.start, r.end, DICTIONARY
        )
        assert {name: r[name] for name in numeric_features} == pytest.approx(
            numeric_features
        )
        assert sorted(r.words) == sorted(
            [*context_words, "path:src", "path:app", "path:py"]
        )


def test_each_rule_matches_once_at_end_of_long_text(spark):
    cases = {
        "private_key": (
            "-----BEGIN RSA PRIVATE KEY-----\n",
            "QUJD" * 9 + "\nREVG",
            "\n-----END",
        ),
        "cloud_key": ("", "AKIA" + "Q7" * 8, ""),
        "service_token": ("token=", "ghp_" + "a1" * 18, ""),
        "web_token": ("", "eyJ" + "hb.Gc" * 8, ""),
        "url_password": ("ftp://me:", "s3cr3t", "@example.org"),
        "assignment": ("DB_PASSWORD: '", "hunter22", "'"),
        "opaque": ("", "Zm9v" * 6 + "==", ""),
    }
    text = (
        generate_text(1, 20_000)
        + " 😀 "
        + " ".join("".join(parts) for parts in cases.values())
    )
    candidates = find_candidates(table(spark, [row(None, text, None)] * 2)).collect()
    expected = [(rule, value) for rule, (_, value, _) in cases.items()]
    assert [(r.rule, text[r.start : r.end]) for r in candidates] == expected * 2


def test_training_requires_both_classes(findings):
    with pytest.raises(ValueError, match="both"):
        train_secret_filter(findings.filter("is_secret"))

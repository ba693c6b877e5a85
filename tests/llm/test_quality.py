from collections import Counter

import pytest

from pitboard.llm.quality import (
    Threshold,
    assess_quality,
    filter_by_quality,
    quality_report,
)
from tests.llm.support import to_multiset, generate_text, row, table, words


def compute_reference_counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        doc_id,
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force(spark, corpus):
    report = quality_report(spark, corpus.folder).collect()
    assert to_multiset([r[:7] for r in report]) == to_multiset(
        [compute_reference_counts(*doc[:2]) for doc in corpus.rows]
    )
    assert all(r.kept == (not r.base_failed and not r.failed_rules) for r in report)

    filtered_df = filter_by_quality(corpus.docs)
    assert filtered_df.columns == corpus.docs.columns
    assert to_multiset(filtered_df.select("doc_id")) == to_multiset(
        [r[:1] for r in report if r.kept]
    )


def test_overlapping_and_distant_repeats_are_counted_once(spark):
    phrase = "a b c d e f g h"
    texts = [
        "x " * 8,
        "x " * 9,
        f"{phrase} y {phrase}",
        f"{phrase}\t{phrase}\n{phrase} z",
        "l\n \nl\r\nl\n \n",
    ]
    report = assess_quality(
        table(spark, [row(*doc) for doc in enumerate(texts)])
    ).collect()
    assert [r[:7] for r in report] == [
        compute_reference_counts(*doc) for doc in enumerate(texts)
    ]
    assert [r.n_repeat_words for r in report] == [0, 9, 16, 24, 0]


def test_each_rule_rejects_only_violating_text(spark):
    # Build texts that each deliberately violate one rule.
    clean_words = words(generate_text(11, 120))
    lines = [" ".join(clean_words[i : i + 12]) for i in range(0, 120, 12)]
    no_stop_words = " ".join(word + "x" for word in clean_words)
    invalid_texts = {
        "word_length": " ".join(
            word if len(word) < 5 else word * 4 for word in clean_words
        ),
        "symbols": " ".join(clean_words) + " #" * 7 + " $$$$$$$$$$$$",
        "capitals": " ".join(clean_words).upper(),
        "digits": " ".join(f"{word} {10**9 + i}" for i, word in enumerate(clean_words)),
        "stop_words": no_stop_words,
        "duplicate_lines": "\nmenu\nhome\n".join(lines),
        "bullet_lines": "\n".join(f"- {line}" for line in lines),
        "ellipsis_lines": "...\n".join(lines),
    }
    rows = [
        row(*doc) for doc in enumerate([*invalid_texts.values(), "\n".join(lines)])
    ] + [row(99, no_stop_words, lang="fi")]
    report = assess_quality(table(spark, rows)).collect()
    assert [r.failed_rules for r in report] == [
        *([name] for name in invalid_texts),
        [],
        [],
    ]
    assert [r.kept for r in report] == [False] * len(invalid_texts) + [True, True]


def test_thresholds_are_configurable_and_need_no_python_udfs_or_shuffles(spark):
    docs = table(spark, [row(1, generate_text(12, 100))])
    strict_df = assess_quality(docs, [Threshold("word_length", low=50)])
    assert not strict_df.first().kept
    assert assess_quality(docs, []).first().kept
    plan = strict_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    with pytest.raises(ValueError, match="unknown ratios"):
        assess_quality(docs, [Threshold("beauty", low=1)])


def test_detects_ellipsis_before_crlf_and_treats_numeric_language_as_unknown(spark):
    text = "".join(
        " ".join(words(generate_text(seed, 12))) + "... \r\n" for seed in range(9)
    )
    docs = table(spark, [row(1, text)]).selectExpr("doc_id", "text", "7 AS lang")
    assert assess_quality(docs).first().failed_rules == ["ellipsis_lines"]

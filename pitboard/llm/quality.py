"""Text quality rules: a table of thresholds compiled into a single projection of built-in expressions."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm.corpus import (
    evaluate_once,
    read_documents,
    text_or_empty,
    split_on_whitespace,
)

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30


class Threshold(NamedTuple):
    """Inclusive bounds on a ratio, applied to texts with at least ``from_words`` words."""

    ratio: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbols": ("n_symbols", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "stop_words": ("n_stop_words", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "bullet_lines": ("n_bullet_lines", "n_lines"),
    "ellipsis_lines": ("n_ellipsis_lines", "n_lines"),
}

THRESHOLDS = (
    Threshold("word_length", low=2.5, high=12),
    Threshold("symbols", high=0.1),
    Threshold("capitals", high=0.4),
    Threshold("digits", high=0.5),
    Threshold("stop_words", low=0.02, from_words=50),
    Threshold("duplicate_lines", high=0.4),
    Threshold("bullet_lines", high=0.9),
    Threshold("ellipsis_lines", high=0.3),
)

# The most common function words in each language.
STOP_WORDS = {
    "de": "als auf das dem den der des die ein eine für im in ist mit nicht sich und von zu".split(),
    "en": "a and are as at be by for from have in is it of on that the this to was with".split(),
    "es": "al con de del el en es la las lo los no para por que se su un una y".split(),
    "fr": "au dans de des du en est et la le les par pas pour que qui sur un une".split(),
}

_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def assess_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, list[str]] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed``, ``kept`` and out-of-range ratios (``failed_rules``).

    A text fails the base check if it has fewer than 20 words, or if over 30% of its words are covered by
    repeated 8-grams. Null and empty texts therefore fail. A row is kept if it passes the base check and
    every threshold. The stop-word rule is skipped when ``lang`` names a language with no stop-word list.
    Rows are evaluated independently, so duplicates and null ids do not affect the result.
    """
    return docs.select(
        "doc_id",
        F.inline(F.array(_evaluate_quality_rules(docs, thresholds, stop_words))),
    )


def filter_by_quality(
    docs: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Mapping[str, list[str]] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, with all their columns."""
    return docs.filter(_evaluate_quality_rules(docs, thresholds, stop_words)["kept"])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and results of the default quality rules for every document."""
    return assess_quality(read_documents(spark, data_dir))


def _evaluate_quality_rules(
    docs: DataFrame,
    thresholds: Sequence[Threshold],
    stop_words: Mapping[str, list[str]],
) -> Column:
    if unknown := {rule.ratio for rule in thresholds} - RATIOS.keys():
        raise ValueError(
            f"unknown ratios {sorted(unknown)}; choose from {sorted(RATIOS)}"
        )
    language = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    stop_words_apply = language.isNull() | language.isin(*stop_words)
    all_stop_words = sorted({word for words in stop_words.values() for word in words})
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def compute_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_matching_chars(text, "[#*$%&|<>]+"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": _count_matching_chars(text, r"\p{Lu}+"),
            "n_digits": _count_matching_chars(text, "[0-9]+"),
            "n_stop_words": F.when(
                stop_words_apply,
                F.size(
                    F.filter(words, lambda word: F.lower(word).isin(all_stop_words))
                ),
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(
                F.filter(
                    lines, lambda line: F.left(F.ltrim(line), F.lit(1)).isin(*"-*•")
                )
            ),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def apply_rules(counts: Column) -> Column:
        word_count = counts["n_words"]
        repeated_count = counts["n_repeat_words"]
        base_failed = (word_count < MIN_WORDS) | (
            100 * repeated_count > MAX_REPEAT_PERCENT * word_count
        )
        failed_rules = F.array(
            *(
                F.when(_violates_threshold(rule, counts), rule.ratio)
                for rule in thresholds
            )
        ).cast("array<string>")
        failed_rules = F.array_compact(failed_rules)
        return F.struct(
            *(counts[name].alias(name) for name in _BASE_COUNTS),
            base_failed.alias("base_failed"),
            (~base_failed & (F.size(failed_rules) == 0)).alias("kept"),
            failed_rules.alias("failed_rules"),
        )

    return evaluate_once(
        evaluate_once(
            F.struct(split_on_whitespace(text).alias("words"), lines.alias("lines")),
            compute_counts,
        ),
        apply_rules,
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(F.replace(line, F.lit("\r")))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _violates_threshold(rule: Threshold, counts: Column) -> Column:
    ratio = F.try_divide(*(counts[name] for name in RATIOS[rule.ratio]))
    return (counts["n_words"] >= rule.from_words) & (
        (ratio < F.lit(rule.low)) | (ratio > F.lit(rule.high))
    )


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return F.length(F.concat_ws("", F.regexp_extract_all(text, F.lit(pattern), 0)))


def _count_repeated_words(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))
    )

    def count_duplicate_coverage(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams, lambda ngram, i: F.struct(ngram.alias("words"), i.alias("at"))
            )
        )
        return F.when(F.size(F.array_distinct(ngrams)) == F.size(ngrams), 0).otherwise(
            evaluate_once(sorted_ngrams, _count_covered_words)
        )

    return F.when(
        F.size(words) > REPEAT_WINDOW, evaluate_once(ngrams, count_duplicate_coverage)
    ).otherwise(0)


def _count_covered_words(ordered: Column) -> Column:
    """Count the words covered by duplicate n-grams, given the n-grams in sorted order."""

    def is_duplicate(ngram: Column, i: Column) -> Column:
        return ngram["words"].isin(
            F.get(ordered, i - 1)["words"], F.get(ordered, i + 1)["words"]
        )

    def sum_coverage(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    return evaluate_once(
        F.sort_array(F.filter(ordered, is_duplicate)["at"]), sum_coverage
    )

"""Secret scanning: high-recall regexes find candidate credentials, and a random forest filters false positives."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboard.llm.corpus import read_documents, text_or_empty
from pitboard.llm.runtime import ColumnBatch, map_text_batches
from pitboard.sources.workspace import materialize_with_metrics, new_scratch_path, stage

# Words that are common in identifiers and placeholders, and unlikely in a random string.
DICTIONARY = """
    access account admin application array base build cache change check class client code config connect content
    context create data default delete document dummy element error event example factory field file format handler
    here index input insert item length list local login manager message method model module name none null number
    object option output password path placeholder process property provider redacted replace request required
    resource response result sample secret server service session setting source state status string system test
    todo token type undefined update user value version word your
""".split()

# When matches overlap, the earlier rule takes precedence. The capture group is the candidate's value.
RULES = {
    "private_key": r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s+([A-Za-z0-9+/=][A-Za-z0-9+/=\s]+[A-Za-z0-9+/=])",
    "cloud_key": r"\b((?:AKIA|ASIA)[A-Z0-9]{16})\b",
    "service_token": r"\b((?:gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{16,})",
    "web_token": r"\b(eyJ[A-Za-z0-9_.-]{27,})",
    "url_password": r"://[^\s:/@]+:([^\s/@]{4,})@",
    "assignment": r"""(?i:passw(?:or)?d|pwd|secret|token|key|credentials?)["']? {0,4}[:=] {0,4}["']?([^\s"',;]{6,})""",
    "opaque": r"([A-Za-z0-9+/_-]{20,}={0,2})",
}

_PATTERNS = {rule: re.compile(pattern, re.ASCII) for rule, pattern in RULES.items()}
_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 128
_CANDIDATE_SCHEMA = "doc_id long, path string, rule string, start int, end int, value string, before string, after string"
_NUMERIC_FEATURES = (
    "length",
    "class_changes",
    "digit_share",
    "capital_share",
    "variety",
    "dictionary_share",
    "syntax",
)
_FEATURES_SQL = """
    SELECT *,
        length(value) AS length,
        (regexp_count(value, '[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+') - 1) / length(value) AS class_changes,
        regexp_count(value, '[0-9]') / length(value) AS digit_share,
        regexp_count(value, '[A-Z]') / length(value) AS capital_share,
        size(array_distinct(regexp_extract_all(value, '(?s)(?=(..))'))) / length(value) AS variety,
        1 - length(regexp_replace(value, '(?i){dictionary}', '')) / length(value) AS dictionary_share,
        length(value) - length(translate(value, '.:()[]{{}}<>', '')) AS syntax,
        concat(
            array('rule:' || rule),
            transform(regexp_extract_all(lower(path), '[a-z]+', 0), word -> 'path:' || word),
            transform(slice(reverse(regexp_extract_all(lower(before), '[a-z]+', 0)), 1, 2), word -> 'before:' || word),
            transform(slice(regexp_extract_all(lower(after), '[a-z]+', 0), 1, 2), word -> 'after:' || word)
        ) AS words
    FROM __THIS__
"""


def find_candidates(docs: DataFrame, path_col: str = "source") -> DataFrame:
    """Return one row per candidate secret.

    The columns are ``doc_id``, ``path``, ``rule``, ``start``, ``end``, ``value``, ``before`` and ``after``.
    ``path_col`` names the column holding the document's source path; it may be missing or null. Offsets are in
    code points. Null or empty texts produce no candidates, and input rows are not deduplicated. Once manually
    labelled with an ``is_secret`` column, the output is the training data for ``train_secret_filter``.
    """
    source_path = (
        F.col(path_col).cast("string") if path_col in docs.columns else F.lit("")
    )
    texts_df = docs.select(
        "doc_id",
        source_path.alias("path"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    return map_text_batches(
        texts_df, _extract_batch_candidates, _CANDIDATE_SCHEMA, slice_bytes=4 << 20
    )


def train_secret_filter(
    findings_df: DataFrame,
    max_findings: int = 50_000,
    num_trees: int = 40,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> PipelineModel:
    """Train a random forest on at most ``max_findings`` labelled candidates, sampled by hash.

    Rows without a label or a value are dropped.
    """
    if not all(word.isalpha() for word in dictionary):
        raise ValueError("dictionary words must consist of letters")
    columns = ["path", "rule", "value", "before", "after"]
    valid_df = findings_df.filter("is_secret IS NOT NULL AND value != ''").selectExpr(
        *columns, "double(is_secret) AS label"
    )
    sample_df = (
        valid_df.fillna("").orderBy(F.xxhash64(*columns, "label")).limit(max_findings)
    )
    sample_df, metrics = materialize_with_metrics(
        stage, sample_df, mixed=F.min("label") < F.max("label")
    )
    if not metrics["mixed"]:
        raise ValueError("the findings must include both real secrets and false ones")
    dictionary_pattern = "|".join(sorted(dictionary, key=len, reverse=True))
    feature_transformer = SQLTransformer(
        statement=_FEATURES_SQL.format(dictionary=dictionary_pattern)
    )
    word_counts_df = (
        feature_transformer.transform(sample_df)
        .selectExpr("explode(words) AS word")
        .groupBy("word")
        .count()
    )
    vocabulary = [
        row.word
        for row in word_counts_df.orderBy(F.desc("count"), "word")
        .limit(_CONTEXT_WORDS)
        .collect()
    ]
    stages = [
        feature_transformer,
        CountVectorizerModel.from_vocabulary(
            vocabulary, "words", "word_flags", binary=True
        ),
        VectorAssembler(
            inputCols=[*_NUMERIC_FEATURES, "word_flags"], outputCol="features"
        ),
        RandomForestClassifier(
            numTrees=num_trees,
            maxDepth=10,
            maxBins=512,
            featureSubsetStrategy="onethird",
            seed=seed,
        ),
    ]
    *feature_stages, forest = Pipeline(stages=stages).fit(sample_df).stages
    # Save and reload to drop the training summary: it references the session, which cannot be serialised to executors.
    forest.save(model_path := new_scratch_path(findings_df.sparkSession))
    return PipelineModel(
        [*feature_stages, RandomForestClassificationModel.load(model_path)]
    )


def scan_for_secrets(
    docs: DataFrame,
    model: PipelineModel,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Return each candidate's ``doc_id``, ``start``, ``end``, ``rule``, ``probability`` and ``is_secret`` prediction.

    The raw value is omitted so that the report can be shared; use ``value_sha256`` to identify duplicate values.
    """
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(find_candidates(docs, path_col).fillna("")).select(
        "doc_id",
        "start",
        "end",
        "rule",
        probability.alias("probability"),
        (probability >= threshold).alias("is_secret"),
        F.sha2("value", 256).alias("value_sha256"),
    )


def secret_report(
    spark: SparkSession, data_dir: str, findings_df: DataFrame
) -> DataFrame:
    """Train a filter on labelled findings and classify every candidate secret in the documents in ``data_dir``."""
    return scan_for_secrets(
        read_documents(spark, data_dir), train_secret_filter(findings_df)
    )


def _extract_batch_candidates(batch: pa.RecordBatch) -> ColumnBatch:
    matched_rows = np.flatnonzero(
        pc.match_substring_regex(batch["text"], "|".join(RULES.values()))
    )
    candidates = [
        (row, *candidate)
        for row in matched_rows
        for candidate in _iter_text_candidates(batch["text"][row].as_py())
    ]
    row_indices, *columns = map(list, zip(*candidates)) if candidates else [[]] * 7
    source_rows = batch.drop_columns("text").take(pa.array(row_indices, pa.int64()))
    fields = dict(zip(("rule", "start", "end", "value", "before", "after"), columns))
    return {"doc_id": source_rows["doc_id"], "path": source_rows["path"], **fields}


def _iter_text_candidates(text: str) -> Iterator[tuple[str, int, int, str, str, str]]:
    matched_mask = np.zeros(len(text), bool)
    for rule, pattern in _PATTERNS.items():
        for match in pattern.finditer(text):
            start, end = match.span(1)
            if not matched_mask[start:end].any():
                matched_mask[start:end] = True
                before = text[max(start - _CONTEXT_CHARACTERS, 0) : start]
                after = text[end : end + _CONTEXT_CHARACTERS]
                yield rule, start, end, match[1], before, after

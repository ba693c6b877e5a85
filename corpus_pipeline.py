"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
All stages except the last preserve the ``documents`` schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitboard.llm.bpe import encode_documents, get_multilingual_rank_path
from pitboard.llm.corpus import read_documents
from pitboard.llm.exact_dedup import drop_exact_duplicates
from pitboard.llm.jaccard_join import drop_near_duplicates
from pitboard.llm.mixing import mix_by_words
from pitboard.llm.quality import filter_by_quality
from pitboard.sources.workspace import (
    materialize_and_clean_up,
    shuffles_freed,
    make_iteration_stager,
)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text.

    Each row is evaluated independently on its full text, so duplicate rows get the same result. A null ``lang``
    uses the stop words of all languages. Extra columns are preserved, and empty input yields empty output.
    """
    return filter_by_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping the row with the largest id (nulls last).

    The full text is compared, and null text is treated as empty. Ties on id and text, including duplicate rows,
    keep the first row ordered by the other columns. Extra columns are preserved, and empty input yields empty output.
    """
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id (nulls last) in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 on five-word shingles of the full text.
    Null or empty text matches nothing. Ties on id are broken by a hash of the text, and duplicate rows are
    kept once. Extra columns are preserved, and empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times for the training mix, and return the rows in sampling order.

    A null source is treated as its own source. Null or empty text is never sampled, and long text is never truncated.
    Duplicate rows are sampled independently. Extra columns are preserved, and empty input yields empty output.
    """
    return mix_by_words(docs).documents(docs)


def byte_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and the SHA-256 digest of the decoded bytes.

    Every row is encoded in full, including duplicates and rows with a null id. Null or empty text produces no
    tokens. Extra columns are dropped, and empty input yields empty output.
    """
    encoded_df = encode_documents(docs, get_multilingual_rank_path(), decode=True)
    return encoded_df.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "sha2(decoded, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("source_mix", source_mix),
    ("byte_bpe", byte_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in ``sf_dir``.

    Each stage's output is materialised in the shared directory and read back. Its scratch tables and the
    previous stage's output are then deleted, so the directory holds at most one stage's intermediate data.
    """
    docs = read_documents(spark, sf_dir)
    stage_next = make_iteration_stager(spark)

    def materialize(df: DataFrame) -> DataFrame:
        with shuffles_freed(spark):
            return stage_next(df)

    for _, stage_fn in STAGES:
        docs = materialize_and_clean_up(
            spark, partial(stage_fn, spark, docs, sf_dir), materialize
        )
    return docs

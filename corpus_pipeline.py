"""Corpus preprocessing pipeline: clean, filter, deduplicate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the data directory.
Intermediate results are materialized as Parquet in the shared scratch directory, so losing an
executor only reruns its in-flight tasks. All stages but the last return the ``documents`` columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixledger.llm import mixing, quality_rules, queries, simhash
from mixledger.runtime import keeps_only_result, materialized


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and filter out documents that fail the quality rules.

    Documents with null or empty text are dropped. If present, ``n_chars`` is recomputed.
    """
    cleaned = quality_rules.clean_documents(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier rejects. Null text is scored as empty.

    The classifier is trained on the raw documents in ``sf_dir``, because few negative examples
    remain after rule-based filtering.
    """
    score = queries.train_quality_model(spark, sf_dir).score(F.col("text"))
    return docs.filter(score >= queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id per cluster. Exact duplicates go too."""
    return simhash.drop_near_duplicates(docs, queries.SIMHASH_CONFIG)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target word count."""
    return mixing.mix_sources(docs, queries.SOURCE_MIX)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each input row as SentencePiece token ids. Null text produces no tokens."""
    return queries.encode_documents(docs)


STAGES = [
    ("quality_rules", clean_lines),
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece_encoding", encode),
]


@keeps_only_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = queries.read_documents(spark, sf_dir)
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    for stage in upstream_stages:
        docs = materialized(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)

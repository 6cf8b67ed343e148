"""Queries that run the operators on a directory of Parquet tables with production settings.

``documents`` has ``doc_id``, ``text`` and ``source``; ``labels`` has ``quality`` and ``toxic``
labels for a subset of the documents; ``embeddings`` has ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mixledger.llm import mixing, quality_rules, sharding, simhash
from mixledger.llm.language_model import fit_and_score
from mixledger.llm.neighbours import SearchConfig, nearest_neighbours
from mixledger.llm.pieces import PieceModel
from mixledger.llm.quality_classifier import QualityModel, fit_quality_model
from mixledger.llm.toxicity import fit_toxicity_model
from mixledger.operators.frames import repartition_small_input

SIMHASH_CONFIG = simhash.SimHashConfig(shingle_words=3, max_distance=2, seed=42)
SOURCE_MIX = mixing.Mix(
    mixing.weight_round_robin([3, 1, 2]), budget_share=1.5, max_passes=2
)
SHARD_RING = sharding.HashRing(shards=8, balance="rows")
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
LABEL_FOLDS = 5
TEXT_FOLDS = 10
QUERY_STRIDE = 20
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"), "doc_id")


def held_out(num_folds: int) -> Column:
    """Flag documents in the holdout fold, the one of ``num_folds`` excluded from training."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == 0
    ).alias("held_out")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out(LABEL_FOLDS))
    return labels.select("doc_id", F.col(label_column).alias("label"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read_training_labels(spark, data_dir, "quality")
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def _with_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs.select("doc_id", held_out(LABEL_FOLDS), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    score = train_quality_model(spark, data_dir).score(F.col("text"))
    return _with_predictions(read_documents(spark, data_dir), score, QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic and its predicted label."""
    labels = read_training_labels(spark, data_dir, "toxic")
    model = fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)
    docs = read_documents(spark, data_dir)
    return _with_predictions(docs, model.score(F.col("text")), TOXICITY_THRESHOLD)


def encode_documents(docs: DataFrame) -> DataFrame:
    """Return each document's piece ids, token count and whether decoding restores its text."""
    result = PieceModel.load(PIECE_MODEL_FILE).encode_and_verify(F.col("text"))
    encoded_df = docs.select("doc_id", result.alias("result")).select(
        "doc_id", "result.*"
    )
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


def compute_piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, with a round-trip check."""
    return encode_documents(read_documents(spark, data_dir))


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        read_documents(spark, data_dir), SIMHASH_CONFIG
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def evaluate_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and counts of removed content."""
    return quality_rules.evaluate_rules(read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *(
            "base_failed",
            "kept",
            "punctuation_lines",
            "navigation_lines",
            "boilerplate_lines",
        ),
        "lost_chars",
    )


def plan_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the training mix, with its source's target."""
    plan = mixing.plan_mix(read_documents(spark, data_dir), SOURCE_MIX)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", sampled_words)


def build_shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, across eight shards balanced to within one row.

    ``grown_shard`` is null because, with bounded loads, a key alone does not determine its shard.
    """
    manifest = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), SHARD_RING
    )
    balance_mode = F.lit(SHARD_RING.balance).alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return manifest.select(
        "doc_id", "size", "text_crc32", balance_mode, "shard", "slot", grown_shard
    )


def compute_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 90% of the corpus."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", held_out(TEXT_FOLDS), "text"
    )
    return fit_and_score(docs, ~F.col("held_out"), keep=("doc_id", "held_out"))


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return nearest_neighbours(queries, vectors, SearchConfig(neighbours=20))

"""Train an unpruned trigram language model on a corpus and score texts with it.

The model grows with the corpus, so it is never broadcast. It is stored as a folder of trie shards,
with n-grams hash-partitioned on their last two words so that no single word causes shard skew.
Counts are pre-aggregated within each block before the shuffle. During scoring, any task can open
any shard, so lookups for a hot word pair are spread across tasks, and only a partial sum per text
and shard is shuffled back.

The folder must be accessible to executors, either by path or by a URI that Arrow can open.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mixledger.llm.ngram_trie import NgramTrie, Smoothing
from mixledger.llm.parcels import (
    SHUFFLE_BLOCK_SCHEMA,
    Records,
    HashRouter,
    batch_parts,
    partition_by_address,
    iter_batch_rows,
    unpack,
)
from mixledger.llm.text import as_numpy, mark_run_starts
from mixledger.llm.trigrams import merged, pairs, windows
from mixledger.llm.vocabulary import (
    Frequencies,
    count_words,
    compute_frequencies,
    with_word_ids,
    build_word_blocks,
)
from mixledger.runtime import keeps_only_result, passing_steps, new_scratch_path
from mixledger.session import settings
from mixledger.sources.folders import Folder

_LOOKUP_BATCH_SIZE = 2**17
_LOW_FOOTPRINT_CONF = {
    # Each scratch table row is a multi-megabyte block, so read rows one at a time.
    "spark.sql.parquet.enableNestedColumnVectorizedReader": "false",
    # Each step's shuffle files are as large as the corpus and are not needed by the next step.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@dataclass(frozen=True)
class PartitionLayout:
    """Text bytes per block, tokens per shard, and fan-out per shuffle stage (see ``parcels``).

    These settings bound task memory and keep shuffle blocks full. They do not affect results.
    """

    block_bytes: int = 2**23
    shard_tokens: int = 2**20
    fan_out: int = 2**10


@dataclass(frozen=True)
class LanguageModel:
    folder: str
    shards: int
    smoothing: Smoothing
    frequencies: Frequencies

    def shard_file(self, shard: int) -> str:
        return f"{self.folder}/tries/{shard}.arrow"


def fit_language_model(
    docs: DataFrame,
    folder: str,
    smoothing: Smoothing = Smoothing(),
    layout: PartitionLayout = PartitionLayout(),
    text_column: str = "text",
) -> LanguageModel:
    """Train on every row, including duplicates, and save the model to a new ``folder``.

    A-Z are lower-cased, and each text is tokenized into words plus an end token. Null is treated
    as empty text. An empty input yields a model in which every token is unknown and has zero cost.
    """
    spark = docs.sparkSession
    with settings(spark, _LOW_FOOTPRINT_CONF), passing_steps(spark):
        texts = docs.select(F.col(text_column).alias("text"), F.lit(0).alias("nothing"))
        blocks = _fit_vocabulary(
            texts, ["nothing"], "text", F.lit(True), folder, layout
        )
        return _fit_tries(blocks, folder, smoothing, layout)


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    metadata = json.loads(Folder(spark, folder).read_text("model.json"))
    frequencies = compute_frequencies(_read_vocabulary(spark, folder))
    return LanguageModel(
        folder, metadata["shards"], Smoothing(**metadata["smoothing"]), frequencies
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    layout: PartitionLayout = PartitionLayout(),
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with the ``keep`` columns and the log10 probability ``score``.

    The output also has ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and
    ``base_score`` (the unigram log10 probability). Texts are scored in full, and a null or empty
    text consists of just the end token. Null and duplicate ids are passed through, other columns
    are ignored, and an empty input gives an empty result.
    """

    @keeps_only_result
    def encode_docs() -> DataFrame:
        blocks = build_word_blocks(
            docs, keep, text_column, F.lit(False), layout.block_bytes
        )
        vocabulary = _read_vocabulary(docs.sparkSession, model.folder)
        return with_word_ids(blocks, vocabulary, model.frequencies.words)

    with settings(docs.sparkSession, _LOW_FOOTPRINT_CONF):
        return keeps_only_result(lambda: _scores(encode_docs(), model, layout))()


def fit_and_score(
    docs: DataFrame,
    train_filter: Column,
    folder: str | None = None,
    smoothing: Smoothing = Smoothing(),
    layout: PartitionLayout = PartitionLayout(),
    keep: Sequence[str] = ("doc_id",),
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows matching ``train_filter`` and score all rows, reading the texts once.

    If no ``folder`` is given, the model is saved to the shared scratch space.
    """
    folder = folder or new_scratch_path(docs.sparkSession, "language-model")

    @keeps_only_result
    def compute_scores() -> DataFrame:
        blocks = _fit_vocabulary(docs, keep, text_column, train_filter, folder, layout)
        return _scores(blocks, _fit_tries(blocks, folder, smoothing, layout), layout)

    with settings(docs.sparkSession, _LOW_FOOTPRINT_CONF):
        return compute_scores()


def _read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/vocabulary")


@keeps_only_result
def _fit_vocabulary(
    docs: DataFrame,
    keep: Sequence[str],
    text_column: str,
    train_filter: Column,
    folder: str,
    layout: PartitionLayout,
) -> DataFrame:
    blocks = build_word_blocks(
        docs, keep, text_column, train_filter, layout.block_bytes
    )
    count_words(blocks).write.parquet(f"{folder}/vocabulary")
    vocabulary = _read_vocabulary(docs.sparkSession, folder)
    return with_word_ids(blocks, vocabulary, vocabulary.count())


def _fit_tries(
    blocks: DataFrame, folder: str, smoothing: Smoothing, layout: PartitionLayout
) -> LanguageModel:
    spark = blocks.sparkSession
    frequencies = compute_frequencies(_read_vocabulary(spark, folder))
    num_shards = math.ceil(frequencies.tokens / layout.shard_tokens)
    num_shards = max(num_shards, spark.sparkContext.defaultParallelism)
    model = LanguageModel(folder, num_shards, smoothing, frequencies)
    shard_router = HashRouter(
        num_shards, layout.fan_out, pairs, ascending=0, combine=merged
    )

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_batch_rows(batches):
            train_mask = np.repeat(
                as_numpy(block["learns"].values), as_numpy(block["lengths"].values)
            )
            v, w, u = windows(
                unpack(block["tokens"])[0][train_mask], frequencies.end_id
            )
            yield shard_router.send(merged([(v, w, u, np.ones_like(v))]))

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        parts = [np.empty((4, 0), dtype=np.int64)]
        num_unmerged = 0
        for shuffle_block in iter_batch_rows(batches):
            if shuffle_block["packed"].is_valid:
                parts.append(shard_router.opened(shuffle_block))
                num_unmerged += parts[-1].shape[1]
            if num_unmerged > max(layout.shard_tokens, len(parts[0][0])):
                parts, num_unmerged = [merged(parts)], 0
        NgramTrie.of(merged(parts), frequencies, smoothing).save(
            model.shard_file(key[0].as_py())
        )
        yield pa.record_batch({"shard": pa.array(key)})

    Folder(spark, folder).make("tries")
    all_shards = spark.range(0, num_shards, 1, 1).toDF("address")
    counts = shard_router.relayed(
        blocks.drop("kept").mapInArrow(count_trigrams, SHUFFLE_BLOCK_SCHEMA)
    )
    by_shard = counts.unionByName(all_shards, allowMissingColumns=True).groupBy(
        "address"
    )
    by_shard.applyInArrow(build_shard, "shard bigint").count()
    metadata_json = json.dumps({"shards": num_shards, "smoothing": asdict(smoothing)})
    Folder(spark, folder).write_text("model.json", metadata_json)
    return model


def _scores(
    blocks: DataFrame, model: LanguageModel, layout: PartitionLayout
) -> DataFrame:
    """Route trigrams to shards, tagged by block and text, and shuffle the summed costs back."""
    frequencies = model.frequencies
    smoothing = model.smoothing
    shard_router = HashRouter(model.shards, layout.fan_out, pairs, ascending=4)
    block_router = HashRouter(
        max(blocks.count(), 1), layout.fan_out, itemgetter(0), ascending=1
    )

    def emit_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_batch_rows(batches):
            lengths = as_numpy(block["lengths"].values)
            trigrams = windows(unpack(block["tokens"])[0], frequencies.end_id)
            text_indices = np.repeat(np.arange(len(lengths)), lengths)
            block_ids = np.broadcast_to(block["block"].as_py(), len(text_indices))
            yield shard_router.send((*trigrams, block_ids, text_indices))

    def sum_costs_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[Records]:
        for shard, requests in shard_router.arrivals(batches):
            trie = NgramTrie.open(model.shard_file(shard))
            for lookups in map(np.hstack, batch_parts(requests, _LOOKUP_BATCH_SIZE)):
                trigrams = lookups[:3]
                text_keys = lookups[3:]
                order = np.argsort(pairs(lookups))
                costs = np.empty_like(order)
                costs[order] = trie.costs(
                    trigrams.take(order, axis=1), frequencies, smoothing
                )
                starts = np.flatnonzero(mark_run_starts(*text_keys))
                yield *text_keys[:, starts], np.add.reduceat(costs, starts)

    def emit_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from block_router.send_all(sum_costs_by_text(batches))

    def compute_unigram_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_batch_rows(batches):
            lengths = as_numpy(block["lengths"].values).astype(np.int64)
            starts = lengths.cumsum() - lengths
            counts = frequencies.of(unpack(block["tokens"])[0])
            log_probs = np.log10(smoothing.unigram(counts, frequencies))
            block_ids = np.full(len(lengths), block["block"].as_py())
            yield pa.record_batch(
                {
                    "home": block_router.destination_of(block_ids).astype(np.int64),
                    "block": block_ids,
                    "text": np.arange(len(lengths)),
                    "n_tokens": lengths,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "base_score": np.add.reduceat(log_probs, starts),
                    "kept": block["kept"].values,
                }
            )

    def add_total_scores(texts: pa.Table, partial_sums: pa.Table) -> pa.Table:
        texts = texts.sort_by([("block", "ascending"), ("text", "ascending")])
        block_ids = as_numpy(texts["block"])
        totals = np.zeros(len(texts), dtype=np.int64)
        for block, text, cost in map(
            block_router.opened, iter_batch_rows(partial_sums.to_batches())
        ):
            np.add.at(totals, np.searchsorted(block_ids, block) + text, cost)
        return texts.append_column("score", pa.array(-smoothing.step * totals))

    lookups = blocks.select("block", "lengths", "tokens").mapInArrow(
        emit_lookups, SHUFFLE_BLOCK_SCHEMA
    )
    partial_sums = block_router.relayed(
        partition_by_address(shard_router.relayed(lookups)).mapInArrow(
            emit_partial_sums, SHUFFLE_BLOCK_SCHEMA
        )
    )
    schema = StructType.fromDDL(
        "home bigint, block bigint, text bigint, n_tokens bigint, n_known bigint, base_score double"
    ).add("kept", blocks.schema["kept"].dataType.elementType)
    texts = blocks.mapInArrow(compute_unigram_scores, schema)
    cogrouped = texts.groupBy("home").cogroup(partial_sums.groupBy("address"))
    train_tokens = F.lit(frequencies.tokens).cast("bigint").alias("train_tokens")
    return cogrouped.applyInArrow(
        add_total_scores, schema.add("score", "double")
    ).select("kept.*", "n_tokens", "n_known", train_tokens, "base_score", "score")

"""Encode texts as blocks of word ids, keeping the vocabulary in a DataFrame at any size.

Each block is dictionary-encoded: it stores its distinct words once and refers to them by index.
Only these dictionaries are aggregated and joined with the vocabulary, so even the most frequent
word contributes just one row per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from mixledger.llm.parcels import PACKED_SCHEMA, pack, to_packed_array, unpack
from mixledger.llm.rows import with_prefix_sums
from mixledger.llm.text import as_numpy, sanitize_text, iter_text_slices, split_words
from mixledger.operators.skew import prepare_for_skew_join
from mixledger.runtime import materialized

END_TOKEN = "\n"
"""The end-of-text token. It cannot collide with any word."""

_LISTED_WORDS = 2**18
_BLOCK_SCHEMA = (
    "learns array<boolean>, lengths array<int>, words array<string>, counts array<int>"
)


@dataclass(frozen=True)
class Frequencies:
    """Run-length encoded counts for every word id.

    Ids are ordered by descending count, so only the first id of each run is stored, and ``N``
    tokens have at most ``sqrt(2N)`` distinct counts. The id after the last is the unknown word id.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    end_id: int

    @property
    def words(self) -> int:
        return int(self.first_ids[-1])

    @property
    def tokens(self) -> int:
        return int(np.diff(self.first_ids) @ self.counts[:-1])

    def of(self, ids: np.ndarray) -> np.ndarray:
        """Return the count for each id.

        Most tokens are frequent words, which use a lookup table to avoid a binary search.
        """
        counts = self._listed.take(ids, mode="clip")
        rare_indices = np.flatnonzero(ids >= _LISTED_WORDS)
        counts[rare_indices] = self._searched(ids[rare_indices])
        return counts

    @cached_property
    def _listed(self) -> np.ndarray:
        return self._searched(np.arange(min(_LISTED_WORDS, self.words + 1)))

    def _searched(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, side="right") - 1]


def build_word_blocks(
    docs_df: DataFrame,
    passthrough_columns: Sequence[str],
    text_column: str,
    is_training: Column,
    block_bytes: int,
) -> DataFrame:
    """Tokenize documents into one row per ``block`` of whole texts.

    ASCII letters are lowercased and ``END_TOKEN`` is appended to each text. ``kept`` (passthrough
    columns), ``learns`` (training flag) and ``lengths`` have one entry per text. ``words`` and
    their ``counts`` in the training texts have one entry per distinct token, and ``tokens`` holds
    indices into them.
    """

    def encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, text_indices, words = split_words(pc.ascii_lower(batch["text"]))
        lengths = np.bincount(text_indices, minlength=len(batch)) + 1
        tokens = np.full(lengths.sum(), len(words))
        tokens[np.arange(len(ids)) + text_indices] = ids
        training_tokens = tokens[np.repeat(as_numpy(batch["learns"]), lengths)]
        arrays = {
            "learns": batch["learns"],
            "lengths": lengths.astype(np.int32),
            "words": pa.concat_arrays([words, pa.array([END_TOKEN], words.type)]),
            "counts": np.bincount(training_tokens, minlength=len(words) + 1).astype(
                np.int32
            ),
            "kept": batch["kept"],
        }
        row = {
            name: pa.ListArray.from_arrays([0, len(v)], v) for name, v in arrays.items()
        }
        return pa.record_batch({**row, "tokens": to_packed_array([pack(tokens)])})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from (
                encode_block(batch[text_slice])
                for text_slice in iter_text_slices(batch["text"], block_bytes)
            )
            pa.default_memory_pool().release_unused()

    texts_df = docs_df.select(
        F.struct(*passthrough_columns).alias("kept"),
        F.coalesce(is_training, F.lit(False)).alias("learns"),
        sanitize_text(F.col(text_column)).alias("text"),
    )
    schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
        "kept", ArrayType(texts_df.schema["kept"].dataType)
    )
    blocks_df = texts_df.mapInArrow(
        encode_batches, schema.add("tokens", StructType.fromDDL(PACKED_SCHEMA))
    )
    return materialized(blocks_df.withColumn("block", F.monotonically_increasing_id()))


def count_words(blocks_df: DataFrame) -> DataFrame:
    """Return each training ``word`` with its ``count`` and ``id``. The most frequent has id 0."""
    word_counts_df = (
        blocks_df.select(F.inline(F.arrays_zip("words", "counts")))
        .filter(F.col("counts") > 0)
        .groupBy(F.col("words").alias("word"))
        .agg(F.sum("counts").alias("count"))
    )
    return with_prefix_sums(
        materialized(word_counts_df), [], [F.desc("count"), "word"], id=F.lit(1)
    )


def compute_frequencies(vocabulary_df: DataFrame) -> Frequencies:
    histogram = vocabulary_df.groupBy("count").agg(
        F.count("*").alias("words"),
        F.max(F.when(F.col("word") == END_TOKEN, F.col("id"))).alias("end"),
    )
    histogram = histogram.toArrow().sort_by([("count", "descending")])
    return Frequencies(
        np.pad(as_numpy(histogram["words"]).cumsum(), (1, 0)),
        np.pad(as_numpy(histogram["count"]), (0, 1)),
        pc.max(histogram["end"]).as_py() or 0,
    )


def with_word_ids(
    blocks_df: DataFrame, vocabulary_df: DataFrame, unknown_id: int
) -> DataFrame:
    """Map each block's ``tokens`` to vocabulary ids and drop its ``words`` and ``counts``."""

    def remap_tokens(block: pa.Table, id_lookup: pa.Table) -> pa.Table:
        (tokens,) = unpack(block["tokens"][0])
        ids = np.full(tokens.max() + 1, unknown_id)
        ids[as_numpy(id_lookup["place"])] = as_numpy(id_lookup["id"])
        column_index = block.schema.get_field_index("tokens")
        return block.set_column(
            column_index, "tokens", to_packed_array([pack(ids[tokens])])
        )

    id_lookup_df = (
        blocks_df.select("block", F.posexplode("words").alias("place", "word"))
        .join(prepare_for_skew_join(vocabulary_df), "word")
        .select(F.col("block").alias("asking"), "place", "id")
    )
    tokens_df = blocks_df.drop("words", "counts")
    cogrouped = tokens_df.groupBy("block").cogroup(id_lookup_df.groupBy("asking"))
    return cogrouped.applyInArrow(remap_tokens, tokens_df.schema)

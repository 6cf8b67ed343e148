"""Audit formatted conversations by parsing them and computing checksums."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mixledger.llm.chat import ChatTemplate

_DIGEST_SCHEMA = (
    "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
_BATCH_ROWS = 4096


def compute_conversation_digests(
    segments: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute one digest row per conversation from ``format_conversations`` text and loss spans.

    ``turns_sha256`` covers the role and content of every turn, each followed by a newline.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text within the loss spans. Hashing is
    order-dependent, so a conversation's segments stream through one task, a batch at a time. Only
    multi-segment conversations are shuffled.
    """
    schema = StructType(
        [segments.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_conversation(
        conv_id: Any, sorted_segments: Iterable[dict[str, Any]]
    ) -> dict[str, Any]:
        turns_hash, loss_hash = sha256(), sha256()
        counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for segment in sorted_segments:
            counts["formatted_chars"] += len(segment["text"])
            for role, content in template.parse(segment["text"]):
                counts["n_turns"] += 1
                turns_hash.update(f"{role}\n{content}\n".encode())
            for span in segment["loss_spans"]:
                loss_text = template.unescape(
                    segment["text"][span["start"] : span["end"]]
                )
                counts["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
        hex_digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        return {"conv_id": conv_id, **counts, **hex_digests}

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        results = (
            digest_conversation(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    def compute_digests(sorted_df: DataFrame) -> DataFrame:
        return sorted_df.select("conv_id", "text", "loss_spans").mapInArrow(
            digest_partition, schema
        )

    multi_segment_df = segments.where(~F.col("is_whole")).repartition("conv_id")
    multi_segment_digests = compute_digests(
        multi_segment_df.sortWithinPartitions("conv_id", "segment")
    )
    return compute_digests(segments.where("is_whole")).union(multi_segment_digests)

"""SentencePiece encoding and decoding as column functions, with no shuffle.

The ``sentencepiece`` package loads the vocabulary and normalises text. Segmentation uses the
streaming search in ``viterbi`` and produces the same ids as the package.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Collection, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mixledger.llm.text import as_numpy, apply_text_udf
from mixledger.llm.viterbi import Segmenter

SPACE = "▁"
_UNKNOWN_TEXT = " ⁇ "
_WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_CHARS = 32
_DECODE_BATCH_ROWS = 256

# Field numbers and model types from the SentencePiece protobuf schema.
_TRAINER_SPEC, _NORMALIZER_SPEC = 2, 3
_MODEL_TYPE, _USER_DEFINED_SYMBOLS = 3, 31
_ADD_DUMMY_PREFIX = 3
_UNIGRAM, _BPE = 1, 2


class _WordEncodingCache(dict):
    """Encodes words on lookup and caches the short ones. The cache is cleared when full."""

    def __init__(self, encode: Callable[[str], bytes]):
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        if len(word) <= _MAX_CACHED_WORD_CHARS:
            self[word] = ids
        return ids


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model, held as its ``.model`` file bytes and serialised with each task."""

    serialized: bytes

    @classmethod
    def load(cls, name: str, model_dir: str | None = None) -> PieceModel:
        """Load a model file from ``model_dir``, which defaults to ``$TOKENIZER_DIR``."""
        return cls(Path(model_dir or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def __post_init__(self) -> None:
        if self._setting(_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE):
            raise ValueError("Only unigram and BPE models are supported.")
        if self._setting(_TRAINER_SPEC, _USER_DEFINED_SYMBOLS, 0):
            raise ValueError("Models with user-defined symbols are not supported.")

    def encode(self, text: Column) -> Column:
        """Encode text as piece ids without truncation. Null or empty text gives an empty array.

        Strings such as ``<s>`` are treated as plain text. Out-of-vocabulary characters fall back to
        byte pieces if the model has them, and otherwise to one unknown id per consecutive run.
        """
        get_model = self._resident()
        return apply_text_udf(
            lambda texts: get_model()._encoded(texts), "array<int>", text
        )

    def encode_and_verify(self, text: Column) -> Column:
        """Return a struct of ``ids`` and ``round_trip``, true if decoding them restores the text.

        This uses one Python worker per task, whereas chaining ``encode`` and ``decode`` uses two.
        """
        get_model = self._resident()

        def encode_and_verify_batch(texts: pa.Array) -> pa.Array:
            ids = get_model()._encoded(texts)
            fields = {
                "ids": ids,
                "round_trip": pc.equal(get_model()._decoded(ids), texts),
            }
            return pa.record_batch(fields).to_struct_array()

        return apply_text_udf(
            encode_and_verify_batch, "ids array<int>, round_trip boolean", text
        )

    def decode(self, ids: Column) -> Column:
        """Decode an array of ids to text. A null or empty array gives the empty string.

        Control and null ids are skipped, out-of-vocabulary ids become the unknown marker, and
        invalid UTF-8 becomes replacement characters. With byte fallback and no normalisation this
        inverts ``encode``, except that U+2581, SentencePiece's whitespace marker, becomes a space.
        """

        @F.arrow_udf("string")
        def decoded(id_lists: pa.Array) -> pa.Array:
            starts = range(0, max(1, len(id_lists)), _DECODE_BATCH_ROWS)
            batches = (id_lists.slice(start, _DECODE_BATCH_ROWS) for start in starts)
            return pa.concat_arrays(list(map(self._decoded, batches)))

        return decoded(F.coalesce(ids, F.array()))

    def _resident(self) -> Callable[[], PieceModel]:
        """Return a getter for the worker's copy of the model, so tasks reuse its caches.

        A worker retains a broadcast value until it runs a task that does not use that broadcast.
        """
        worker_cache = SparkSession.active().sparkContext.broadcast({})
        return lambda: worker_cache.value.setdefault("model", self)

    def _encoded(self, texts: pa.Array) -> pa.Array:
        encoded = [self._encoder(text) for text in as_numpy(texts)]
        offsets = np.cumsum([0, *map(len, encoded)])
        return pa.ListArray.from_arrays(
            offsets, np.concatenate([np.empty(0, "i4"), *encoded])
        )

    def _decoded(self, id_lists: pa.Array) -> pa.Array:
        surfaces, initial_idx = self._surfaces
        ids = as_numpy(id_lists.flatten().drop_null())
        row_idx = as_numpy(
            pc.list_parent_indices(id_lists).filter(id_lists.flatten().is_valid())
        )
        ids = np.where(
            (ids >= 0) & (ids < len(initial_idx)), ids, self._processor.unk_id()
        )
        has_text = initial_idx[ids] >= 0
        ids = ids[has_text]
        offsets = np.searchsorted(row_idx[has_text], np.arange(len(id_lists) + 1))
        row_starts = offsets[:-1][np.diff(offsets) > 0]
        ids[row_starts] = initial_idx[ids[row_starts]]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, surfaces.take(ids)), b""
        )
        return pa.array(
            [data.decode(errors="replace") for data in as_numpy(joined)], pa.string()
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.serialized)

    @cached_property
    def _encoder(self) -> Callable[[str], np.ndarray]:
        model = self._processor
        vocab = {
            model.id_to_piece(i): i
            for i in range(len(model))
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        segmenter = Segmenter(
            {piece: model.get_score(i) for piece, i in vocab.items()},
            by_merges=self._setting(_TRAINER_SPEC, _MODEL_TYPE, _UNIGRAM) == _BPE,
        )
        unk_id = model.unk_id()
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        pretokenizer = _build_pretokenizer_pattern(vocab)

        def encode_word(word: str) -> bytes:
            ids = array("i")
            for piece in segmenter.segment(word):
                if piece in vocab:
                    ids.append(vocab[piece])
                else:
                    ids.extend(byte_ids[byte] for byte in piece.encode())
            return ids.tobytes()

        word_cache = _WordEncodingCache(encode_word)

        def encode_text(text: str) -> np.ndarray:
            encoded_words = map(
                word_cache.__getitem__, pretokenizer.findall(model.normalize(text))
            )
            ids = np.frombuffer(b"".join(encoded_words), dtype=np.int32)
            return ids[(ids != unk_id) | (np.diff(ids, prepend=-1) != 0)]

        return encode_text

    @cached_property
    def _surfaces(self) -> tuple[pa.Array, np.ndarray]:
        """The surface bytes of each id, and the index of its text-initial form (-1 if none)."""
        model = self._processor
        has_dummy_prefix = self._setting(_NORMALIZER_SPEC, _ADD_DUMMY_PREFIX, 1)
        surfaces = []
        trimmed_surfaces = []
        initial_idx = np.arange(len(model))
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_control(i):
                surface, initial_idx[i] = b"", -1
            elif model.is_byte(i):
                surface = bytes.fromhex(piece[3:5])
            elif model.is_unknown(i):
                surface = _UNKNOWN_TEXT.encode()
            else:
                surface = piece.replace(SPACE, " ").encode()
            if has_dummy_prefix and piece.startswith(SPACE):
                initial_idx[i] = len(model) + len(trimmed_surfaces)
                trimmed_surfaces.append(surface[1:])
            surfaces.append(surface)
        return pa.array(surfaces + trimmed_surfaces, pa.binary()), initial_idx

    def _setting(self, spec_number: int, field_number: int, default: int) -> int:
        specs = (
            value
            for number, value in _iter_protobuf_fields(self.serialized)
            if number == spec_number
        )
        return dict(_iter_protobuf_fields(b"".join(specs))).get(field_number, default)


def _build_pretokenizer_pattern(pieces: Collection[str]) -> re.Pattern[str]:
    """Build a regex that splits text only at boundaries that no piece can span.

    All segmentation paths converge there, so words can be encoded and cached independently.
    """
    if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
        return re.compile(".+", re.DOTALL)
    pre_punct_chars = {
        SPACE,
        *(char for piece in pieces for char in re.findall("(?s).(?=[.,])", piece)),
    }
    word_pattern = (
        f"(?:[^{SPACE}.,]++|(?<=[{re.escape(''.join(sorted(pre_punct_chars)))}])[.,])*+"
    )
    return re.compile(f"{SPACE}*+[.,]?{word_pattern}")


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte, pos = message[pos], pos + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = {1: 8, 5: 4}.get(wire_type) or read_varint()
            yield field_number, message[pos : pos + length]
            pos += length

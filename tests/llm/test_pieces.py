"""Tests for streaming Viterbi: parity with ``sentencepiece`` and lossless round trips."""

import struct
from itertools import cycle, islice

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from mixledger.llm import queries
from mixledger.llm.pieces import PieceModel
from mixledger.llm.viterbi import Segmenter
from mixledger.operators.frames import create_literal_df
from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns

VOCABULARIES = st.dictionaries(
    st.text("ab", min_size=2, max_size=5), st.integers(-6, -1)
)


@pytest.fixture(scope="module")
def package():
    return SentencePieceProcessor(
        model_proto=PieceModel.load(queries.PIECE_MODEL_FILE).serialized
    )


def build_unigram_model_proto(scores):
    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, score, piece_type):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(text, score, 1) for text, score in scores.items()),
    ]
    return b"".join(pieces) + encode_field(3, encode_field(1, b"identity"))


def reference_bpe_merge(text, scores):
    pieces = list(text)
    while candidates := [
        (-scores[pieces[i] + pieces[i + 1]], i)
        for i in range(len(pieces) - 1)
        if pieces[i] + pieces[i + 1] in scores
    ]:
        _, i = min(candidates)
        pieces[i : i + 2] = [pieces[i] + pieces[i + 1]]
    return pieces


@settings(max_examples=400, deadline=None)
@given(VOCABULARIES, st.lists(st.text("aabbc", max_size=30), max_size=3))
def test_segmenter_matches_reference_bpe_for_any_vocabulary(scores, texts):
    segmenter = Segmenter(scores | {"a": -9, "b": -9}, by_merges=True)
    assert [list(segmenter.segment(text)) for text in texts] == [
        reference_bpe_merge(t, scores) for t in texts
    ]


@settings(max_examples=400, deadline=None)
@given(VOCABULARIES, st.text("ab", max_size=40))
def test_segmenter_maximizes_total_score(multichar_scores, text):
    scores = multichar_scores | {"a": -3, "b": -4}
    best_scores = [0]
    for end in range(1, len(text) + 1):
        best_scores.append(
            max(
                best_scores[start] + scores.get(text[start:end], -999)
                for start in range(end)
            )
        )
    pieces = list(Segmenter(scores, by_merges=False).segment(text))
    assert "".join(pieces) == text and sum(map(scores.get, pieces)) == best_scores[-1]


def test_segmenter_emits_pieces_before_end_of_input():
    segmenter = Segmenter(
        {"a": -3, "b": -3, "c": -3, "ab": -1, "bc": -2}, by_merges=False
    )
    assert list(islice(segmenter.segment(cycle("abc")), 4)) == ["ab", "c", "ab", "c"]


def test_sample_token_ids_match_sentencepiece(spark, sample_dir, package):
    texts = dict(
        collect_sorted(
            queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
        )
    )
    encoded = queries.compute_piece_encodings(spark, sample_dir).collect()
    assert len(encoded) == len(texts) and all(row.round_trip for row in encoded)
    assert all(row.ids == package.encode(texts[row.doc_id]) for row in encoded)


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, package):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s><unk><0x41>",
        "梦𠜎ﬁ",
        *(" " * n + "a  " for n in range(40)),
    ]
    rows = [*enumerate(texts), (0, None), (None, "unnamed")]
    encoded_df = queries.encode_documents(with_clashing_columns(documents(spark, rows)))
    expected = [(doc_id, package.encode(text or ""), True) for doc_id, text in rows]
    assert collect_sorted(encoded_df, "doc_id", "ids", "round_trip") == sorted(
        expected, key=repr
    )
    assert queries.encode_documents(documents(spark, [])).isEmpty()


def test_decode_handles_null_special_and_invalid_ids(spark, package):
    hello_ids = package.encode("hello there")
    id_lists = [
        None,
        [],
        [1, *hello_ids, None, 2],
        [-1, 10**6],
        [package.piece_to_id("<0xE2>")],
    ]
    ids_df = create_literal_df(spark, enumerate(id_lists), "number int, ids array<int>")
    decoded_df = ids_df.select(
        "number", PieceModel.load(queries.PIECE_MODEL_FILE).decode(F.col("ids"))
    )
    assert [text for _, text in collect_sorted(decoded_df)] == [
        "",
        "",
        "hello there",
        " ⁇  ⁇ ",
        "�",
    ]


def test_unigram_model_token_ids_match_sentencepiece(spark):
    scores = {
        "▁": -2,
        "a": -3,
        "b": -3.5,
        "▁a": -2.25,
        "ab": -3.125,
        "bab": -4.75,
        "▁ba": -5.0625,
    }
    serialized = build_unigram_model_proto(scores)
    texts = ["abab bab", "  baba   a ", "ab??b ?", ""]
    ids_col = PieceModel(serialized).encode(F.col("text"))
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    actual = collect_sorted(
        documents(spark, enumerate(texts)).select("doc_id", ids_col)
    )
    assert actual == list(enumerate(expected))

"""Rule-based quality filtering: drop non-prose lines, then documents that lose too much text.

Documents are evaluated independently, in a single pass with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixledger.llm.rows import with_struct_fields
from mixledger.llm.text import TokenizedTexts, as_numpy, apply_text_udf, split_words

# Website navigation text, matched against the whole line.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "home",
    "log in",
    "main menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases typical of legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "uses cookies",
    "we use cookies",
)

_SYMBOL_PATTERN = r"[#*$%&|<>]"
_SPECIAL_CHAR_PATTERN = r"[#*$%&<>!?=~^{}]"
_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
_MENU_SEPARATOR_PATTERN = r"\||\s[»›>•·/]\s"
_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "punctuation_lines",
    "navigation_lines",
    "boilerplate_lines",
    "line_chars",
    "lost_chars",
)
_RULE_RESULT_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in _COUNT_COLUMNS),
        "base_failed boolean, kept boolean, cleaned string",
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level rules.

    A line fails the *punctuation* rule if it has no sentence-ending punctuation, or if it has more
    than ``free_loud_marks`` special characters (such as ``!``, ``#`` or ``{``) and they exceed
    ``max_loud_share`` of its length. It is *navigation* if it matches a navigation phrase, or is a
    menu of three or more items averaging at most ``menu_item_chars``. It is *boilerplate* if it
    contains a boilerplate phrase and is no longer than ``notice_chars``; the length limit preserves
    real paragraphs about topics such as privacy policies.
    """

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.4
    free_loud_marks: int = 3
    max_loud_share: float = 0.1
    menu_item_chars: int = 25
    notice_chars: int = 200
    navigation: Sequence[str] = NAVIGATION_PHRASES
    boilerplate: Sequence[str] = BOILERPLATE_PHRASES


def evaluate_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Add quality metrics, the ``cleaned`` text and a ``kept`` flag to every row.

    Computed on the original text: ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, non-blank lines that duplicate an earlier line; ``n_repeat_words``, words in a
    repeated n-gram; and ``base_failed``, set for too few words or too much repetition.
    From the line rules: the number of lines failing each rule, and the code points in all trimmed
    lines (``line_chars``) and in failed ones (``lost_chars``). Blank lines are preserved.

    Null text is treated as empty and rejected. Texts are never truncated, duplicate rows get the
    same result, and a value exactly at a threshold passes. Existing columns with these names are
    overwritten.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            partial(_evaluate_batch, rules), _RULE_RESULT_SCHEMA, F.col(text_column)
        ),
    )


def clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass ``evaluate_rules``, with text cleaned and other columns intact."""

    def clean_batch(texts: pa.Array) -> pa.Array:
        results = _evaluate_batch(rules, texts)
        return pc.if_else(results.field("kept"), results.field("cleaned"), None)

    cleaned = apply_text_udf(clean_batch, "string", F.col(text_column))
    return docs.withColumn(text_column, cleaned).filter(F.col(text_column).isNotNull())


def _evaluate_batch(rules: QualityRules, texts: pa.Array) -> pa.StructArray:
    def sum_by_doc(
        doc_idx: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_idx, weights, len(texts)).astype(np.int64)

    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    doc_idx = as_numpy(pc.list_parent_indices(line_lists))
    trimmed = pc.ascii_trim_whitespace(lines)
    line_lengths = as_numpy(pc.utf8_length(trimmed))
    failures = _find_line_failures(rules, trimmed, line_lengths)
    failed = np.logical_or.reduce(list(failures.values()))
    offsets = np.concatenate([[0], np.cumsum(sum_by_doc(doc_idx[~failed]))])
    cleaned = pc.binary_join(
        pa.ListArray.from_arrays(offsets, lines.filter(~failed)), "\n"
    )

    words = split_words(texts)
    is_duplicate_line = _is_duplicate(
        _factorize(doc_idx * len(lines) + _factorize(lines))
    )
    metrics = {
        "n_words": sum_by_doc(words.owners),
        "word_chars": sum_by_doc(
            words.owners, as_numpy(pc.utf8_length(words.vocabulary))[words.ids]
        ),
        "n_symbols": _count_matches(texts, _SYMBOL_PATTERN),
        "n_dup_lines": sum_by_doc(doc_idx[is_duplicate_line & (line_lengths > 0)]),
        "n_repeat_words": sum_by_doc(
            words.owners[_is_in_repeated_ngram(words, rules.repeat_window)]
        ),
        **{
            f"{rule}_lines": sum_by_doc(doc_idx[mask])
            for rule, mask in failures.items()
        },
        "line_chars": sum_by_doc(doc_idx, line_lengths),
        "lost_chars": sum_by_doc(doc_idx, line_lengths * failed),
    }
    too_repetitive = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | too_repetitive
    passed = ~base_failed & (
        metrics["lost_chars"] <= rules.max_lost_share * metrics["line_chars"]
    )
    metrics |= {"base_failed": base_failed, "kept": passed, "cleaned": cleaned}
    return pa.record_batch(metrics).to_struct_array()


def _find_line_failures(
    rules: QualityRules, lines: pa.Array, line_lengths: np.ndarray
) -> dict[str, np.ndarray]:
    n_special = _count_matches(lines, _SPECIAL_CHAR_PATTERN)
    is_symbol_heavy = (n_special > rules.free_loud_marks) & (
        n_special > rules.max_loud_share * line_lengths
    )
    n_menu_items = _count_matches(lines, _MENU_SEPARATOR_PATTERN) + 1
    is_menu = (n_menu_items >= 3) & (
        line_lengths <= n_menu_items * rules.menu_item_chars
    )
    is_nav_link = _contains_phrase(
        lines, r"^[^\pL\pN]*({})[^\pL\pN]*$", rules.navigation
    )
    has_boilerplate = _contains_phrase(lines, r"(^|\PL)({})(\PL|$)", rules.boilerplate)
    return {
        "punctuation": is_symbol_heavy
        | ((line_lengths > 0) & ~_matches_pattern(lines, _SENTENCE_END_PATTERN)),
        "navigation": is_menu | is_nav_link,
        "boilerplate": has_boilerplate & (line_lengths <= rules.notice_chars),
    }


def _count_matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return as_numpy(pc.count_substring_regex(texts, pattern)).astype(np.int64)


def _matches_pattern(texts: pa.Array, pattern: str) -> np.ndarray:
    return as_numpy(pc.match_substring_regex(texts, pattern, ignore_case=True))


def _contains_phrase(
    texts: pa.Array, pattern_template: str, phrases: Sequence[str]
) -> np.ndarray:
    if not phrases:
        return np.zeros(len(texts), dtype=bool)
    return _matches_pattern(
        texts, pattern_template.format("|".join(map(re.escape, phrases)))
    )


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as integer codes, starting from 0 in order of first appearance."""
    return as_numpy(pc.dictionary_encode(values).indices).astype(np.int64)


def _is_duplicate(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0


def _is_in_repeated_ngram(words: TokenizedTexts, ngram_size: int) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once in their document.

    N-grams get collision-free codes by prefix doubling, which pairs the codes of two shorter ones.
    Codes are distinct across documents, so an n-gram spanning a document boundary matches no other.
    """
    n_words = len(words.ids)
    codes = _factorize(words.owners * n_words + words.ids)
    width = 1
    while width < ngram_size:
        step = min(width, ngram_size - width)
        codes = _factorize(codes[:-step] * n_words + codes[step:])
        width = width + step
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    mask = np.zeros(n_words, dtype=bool)
    for offset in range(ngram_size):
        mask[starts + offset] = True
    return mask

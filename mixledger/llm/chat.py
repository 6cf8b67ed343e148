"""Format multimodal conversations for supervised fine-tuning.

A turn is a list of typed parts: text, images, audio and documents. A visitor flattens them into
one string, replacing each attachment with a placeholder and recording its offset, URI and expanded
token count. Formatting uses only built-in Spark expressions.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mixledger.llm.text import sanitize_text, word_count
from mixledger.runtime import materialized

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
_ATTACHMENTS_SCHEMA = (
    "array<struct<offset: bigint, type: string, uri: string, tokens: bigint>>"
)
_MARKERS_PER_TURN = 3


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``turn_start``, role, ``content_start``, content and ``turn_end``.

    Within roles and text, the first character of a marker, placeholder or ``reserved`` string is
    escaped as a character reference such as ``&#60;`` to prevent control token injection.
    """

    turn_start: str = "<s>"
    content_start: str = "<|content|>"
    turn_end: str = "</s>"
    image: str = "<|image|>"
    audio: str = "<|audio|>"
    document: str = "<|document|>"
    reserved: Sequence[str] = ("[INST]", "[/INST]", "<unk>")
    trained_roles: Sequence[str] = ("assistant",)

    def __post_init__(self) -> None:
        for control in self.controls:
            if not re.fullmatch(r"[^\w&#;][^&#;]+", control) or any(
                other[0] in control[1:] for other in self.controls
            ):
                raise ValueError(
                    f"{control!r} must open with a mark that occurs inside no control string, "
                    "and must not hold &, # or ;."
                )

    @property
    def controls(self) -> list[str]:
        markers = [self.turn_start, self.content_start, self.turn_end]
        return [*markers, self.image, self.audio, self.document, *self.reserved]

    def escape(self, text: Column) -> Column:
        """Escape control strings, including a trailing prefix that the next part could complete."""
        escaped = sanitize_text(text)
        for first_char, suffixes in self._openings().items():
            truncated = {
                suffix[:length] for suffix in suffixes for length in range(len(suffix))
            }
            full, partial = (
                "|".join(map(re.escape, sorted(options)))
                for options in (suffixes, truncated)
            )
            pattern = rf"{re.escape(first_char)}(?={full}|(?:{partial})\z)"
            escaped = F.regexp_replace(escaped, pattern, f"&#{ord(first_char)};")
        return escaped

    def unescape(self, text: str) -> str:
        return re.sub(r"&#(\d+);", lambda match: chr(int(match[1])), text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text into an unescaped ``(role, content)`` pair for each turn."""
        turn_pattern = "(.*?)".join(
            map(re.escape, (self.turn_start, self.content_start, self.turn_end))
        )
        matches = re.findall(turn_pattern, formatted, re.DOTALL)
        return [
            (self.unescape(role), self.unescape(content)) for role, content in matches
        ]

    def _openings(self) -> dict[str, list[str]]:
        """Map each leading character to the suffixes that require it to be escaped.

        The ampersand comes first because escaping introduces more ampersands.
        """
        suffixes_by_char = {"&": ["#"]}
        for control in self.controls:
            suffixes_by_char.setdefault(control[0], []).append(control[1:])
        return suffixes_by_char


@dataclass(frozen=True)
class TokenCosts:
    """Token costs by content type: one token per image patch, and fixed rates otherwise.

    An attachment of unknown size counts as one patch, second or page. ``count_text`` counts text
    tokens and defaults to a word count.
    """

    patch_pixels: int = 28
    per_second: float = 25.0
    per_page: int = 256
    count_text: Callable[[Column], Column] = word_count


class PartVisitor(ABC):
    """Builds one expression that dispatches on part type. Unknown types are treated as text."""

    def visit(self, part: Column) -> Column:
        return (
            F.when(part["type"] == "image", self.image(part))
            .when(part["type"] == "audio", self.audio(part))
            .when(part["type"] == "document", self.document(part))
            .otherwise(self.text(part))
        )

    @abstractmethod
    def text(self, part: Column) -> Column: ...

    @abstractmethod
    def image(self, part: Column) -> Column: ...

    @abstractmethod
    def audio(self, part: Column) -> Column: ...

    @abstractmethod
    def document(self, part: Column) -> Column: ...


@dataclass(frozen=True)
class _PartRenderer(PartVisitor):
    """Converts a part to a ``rendered`` string plus, for attachments, its type, URI and tokens."""

    template: ChatTemplate
    costs: TokenCosts

    def text(self, part: Column) -> Column:
        return self._flat(self.template.escape(part["text"]), part, F.lit(None))

    def image(self, part: Column) -> Column:
        patches_x, patches_y = (
            F.greatest(F.ceil(part[dim] / self.costs.patch_pixels), F.lit(1))
            for dim in ("width", "height")
        )
        return self._flat(F.lit(self.template.image), part, patches_x * patches_y)

    def audio(self, part: Column) -> Column:
        has_valid_duration = (part["seconds"] > 0) & (part["seconds"] < float("inf"))
        seconds = F.when(has_valid_duration, part["seconds"]).otherwise(1)
        return self._flat(
            F.lit(self.template.audio), part, F.ceil(seconds * self.costs.per_second)
        )

    def document(self, part: Column) -> Column:
        pages = F.greatest(part["pages"], F.lit(1)).cast("bigint")
        return self._flat(
            F.lit(self.template.document), part, pages * self.costs.per_page
        )

    @staticmethod
    def _flat(rendered: Column, part: Column, tokens: Column) -> Column:
        return F.struct(
            rendered.alias("rendered"),
            part["type"].alias("type"),
            part["uri"].alias("uri"),
            tokens.cast("bigint").alias("tokens"),
        )


def text_to_parts(text: Column) -> Column:
    """Wrap plain text in a single-element parts array."""
    values = {"type": F.lit("text"), "text": text}
    fields = (
        values.get(n, F.lit(None)).cast(dtype).alias(n)
        for n, dtype in PART_FIELDS.items()
    )
    return F.array(F.struct(*fields))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    costs: TokenCosts = TokenCosts(),
    segment_turns: int = 256,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts`` (see ``PART_FIELDS``).

    Each output row is a ``segment`` of at most ``segment_turns`` turns, so row size does not grow
    with conversation length. Concatenating segments in sort order gives the full conversation, and
    ``is_whole`` flags single-segment conversations. The other columns are ``n_turns``, ``text``,
    ``loss_spans`` (zero-based ``start`` and ``end`` code point offsets of each trained turn's
    content), ordered ``attachments`` (``offset``, ``type``, ``uri`` and ``tokens``) and
    ``expanded_tokens``, the total token count of text, roles, markers and attachments.

    Turns are ordered by number, nulls last, with ties broken by formatted text. Duplicate rows are
    kept as repeated turns. A null role, text, part or parts array is treated as empty, and null
    ids form one conversation. Extra columns are ignored, and empty input gives an empty result.
    """
    turn_bucket = F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(2**63 - 1))
    rendered_df = _render_turns(
        _with_single_segment_flag(turns, turn_bucket, segment_turns), template, costs
    )
    partition_cols = ("conv_id", "is_whole", "stretch")
    turn_window = Window.partitionBy(*partition_cols).orderBy(
        "turn", "text", "attachments"
    )
    positioned_df = (
        rendered_df.withColumn("stretch", turn_bucket)
        .withColumn("place", F.row_number().over(turn_window))
        .withColumn("piece", F.floor((F.col("place") - 1) / segment_turns))
    )
    segment_window = Window.partitionBy(*partition_cols, "piece").orderBy("place")
    content_end = F.sum(F.length("text")).over(segment_window) - len(template.turn_end)
    positioned_df = positioned_df.withColumn("end", content_end).withColumn(
        "start", F.col("end") - F.col("length")
    )

    shifted_attachments = F.transform(
        "attachments", lambda a: a.withField("offset", a.offset + F.col("start"))
    )
    turn = F.struct("place", "text", shifted_attachments.alias("attachments"))
    segments = positioned_df.groupBy(*partition_cols, "piece").agg(
        F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sort_array(
            F.collect_list(F.when(F.col("trained"), F.struct("start", "end")))
        ).alias("loss_spans"),
        F.sum("tokens").alias("expanded_tokens"),
    )
    return segments.select(
        "conv_id",
        F.struct("stretch", "piece").alias("segment"),
        "is_whole",
        F.size("turns").alias("n_turns"),
        F.array_join("turns.text", "").alias("text"),
        "loss_spans",
        F.flatten("turns.attachments").alias("attachments"),
        "expanded_tokens",
    )


def _with_single_segment_flag(
    turns: DataFrame, turn_bucket: Column, segment_turns: int
) -> DataFrame:
    """Add ``is_whole``, which is true for single-segment conversations.

    Multi-segment ids are materialized so that Spark can broadcast them when there are few.
    """
    join_key = F.struct("conv_id")
    is_split = (F.min(turn_bucket) < F.max(turn_bucket)) | (
        F.count("*") > segment_turns
    )
    split_flags = turns.groupBy("conv_id").agg(is_split.alias("is_split"))
    split_ids = materialized(
        split_flags.filter("is_split").select(join_key.alias("split"))
    )
    return (
        turns.select("conv_id", "turn", "role", "parts")
        .join(split_ids, join_key == F.col("split"), "left")
        .withColumn("is_whole", F.col("split").isNull())
    )


def _render_turns(
    turns: DataFrame, template: ChatTemplate, costs: TokenCosts
) -> DataFrame:
    """Render each turn's ``text`` and compute the ``length`` and ``attachments`` of its content."""
    parts = F.coalesce("parts", F.array())
    rendered_parts_df = turns.select(
        "conv_id",
        "is_whole",
        "turn",
        template.escape(F.col("role")).alias("role"),
        F.col("role").isin(*template.trained_roles).alias("trained"),
        F.transform(parts, _PartRenderer(template, costs).visit).alias("flat"),
    )

    def accumulate_part(acc: Column, part: Column) -> Column:
        attachment = F.struct(
            acc.offset.alias("offset"), part.type, part.uri, part.tokens
        )
        attachments = F.when(part.tokens.isNull(), acc.found).otherwise(
            F.concat(acc.found, F.array(attachment).cast(_ATTACHMENTS_SCHEMA))
        )
        offset = acc.offset + F.length(part.rendered)
        return F.struct(offset.alias("offset"), attachments.alias("found"))

    initial_acc = F.struct(F.lit(0), F.array()).cast(
        f"struct<offset: bigint, found: {_ATTACHMENTS_SCHEMA}>"
    )
    content = F.array_join("flat.rendered", "")
    text = F.concat(
        *(F.lit(template.turn_start), "role", F.lit(template.content_start)),
        *(content, F.lit(template.turn_end)),
    )
    role_and_text = F.concat_ws(
        " ", "role", F.filter("flat", lambda part: part.tokens.isNull()).rendered
    )
    attachment_tokens = F.aggregate(
        "flat.tokens",
        F.lit(0).cast("bigint"),
        lambda acc, tokens: acc + F.zeroifnull(tokens),
    )
    return rendered_parts_df.select(
        "conv_id",
        "is_whole",
        "turn",
        "trained",
        text.alias("text"),
        F.length(content).alias("length"),
        F.aggregate("flat", initial_acc, accumulate_part, lambda acc: acc.found).alias(
            "attachments"
        ),
        (costs.count_text(role_and_text) + attachment_tokens + _MARKERS_PER_TURN).alias(
            "tokens"
        ),
    )

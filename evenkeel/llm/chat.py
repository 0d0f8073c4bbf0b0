"""Chat formatting for training data that prevents message content from injecting extra turns.

Rendered output is parsed back and compared with its source. Content that fails this round trip is
escaped progressively more broadly until it passes. Text without conflicts is left unchanged. Only
turns are shuffled, once, and very long conversations are split across tasks.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
)

from evenkeel.llm.tasks import make_arrow_mapper, iter_rows, settle, utf8
from evenkeel.operators.skew import lookup_join

PART_BYTES = 4 << 20
FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, n_turns int, n_escaped int, "
    "loss_spans array<struct<start: int, end: int>>, text string"
)

# An escape sequence holds a character's code point, such as \u{3c}. Surrogates are excluded.
_ESCAPED = re.compile(r"\\u\{(?!d[89a-f]..\})(0|[1-9a-f][0-9a-f]{0,4}|10[0-9a-f]{4})\}")
_SORT_COLUMNS = ("conv_id", "unnumbered", "turn", "role", "text")
_BYTES_PER_TURN = 64


class MalformedChatError(ValueError):
    """Raised when text does not follow the grammar of its chat template."""


class Turn(NamedTuple):
    role: str
    text: str


def _escape(text: str, pattern: re.Pattern) -> str:
    return pattern.sub(lambda match: f"\\u{{{ord(match[0]):x}}}", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda match: chr(int(match[1], 16)), text)


@dataclass(frozen=True)
class ChatTemplate:
    """The grammar of a conversation: ``(start role separator text end)*``. Defaults to ChatML.

    Attributes:
        reserved: strings that a tokenizer treats as control tokens. Like ``start`` and ``end``,
            they must not appear unescaped in a role or text.
    """

    start: str = "<|im_start|>"
    separator: str = "\n"
    end: str = "<|im_end|>\n"
    reserved: tuple[str, ...] = ("<|im_end|>", "<|endoftext|>")

    def __post_init__(self):
        if not all((self.start, self.separator, self.end, *self.reserved)):
            raise ValueError("The markers of a template must not be empty.")

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile(
            "|".join(map(re.escape, (self.end, self.start, *self.reserved)))
        )

    @cached_property
    def _remedies(self) -> list[tuple[re.Pattern, re.Pattern]]:
        """Return the (role, text) escape patterns, from narrowest to broadest.

        The first level matches the first character of a marker or escape sequence. The second
        matches any marker character, for content that only forms a marker with adjacent text.
        """
        conflict_pattern = f"{self._control.pattern}|{_ESCAPED.pattern}"
        role_pattern, text_pattern = (
            re.compile(f"(?={pattern}).", re.DOTALL)
            for pattern in (
                f"{conflict_pattern}|{re.escape(self.separator)}",
                conflict_pattern,
            )
        )
        marker_chars = "".join(
            ["\\", self.start, self.separator, self.end, *self.reserved]
        )
        fallback_pattern = re.compile(
            f"[{re.escape(''.join(sorted(set(marker_chars))))}]"
        )
        return [(role_pattern, text_pattern), (fallback_pattern, fallback_pattern)]

    def parse(self, formatted: str) -> list[Turn]:
        """Parse formatted text into unescaped turns in a single left-to-right pass."""
        turns, pos = [], 0
        while pos < len(formatted):
            if not formatted.startswith(self.start, pos):
                raise MalformedChatError(f"No turn starts at {pos}.")
            pos += len(self.start)
            role_end = formatted.find(self.separator, pos)
            if role_end < 0 or self._control.search(formatted, pos, role_end):
                raise MalformedChatError(f"The role at {pos} does not end.")
            text_start = role_end + len(self.separator)
            end_match = self._control.search(formatted, text_start)
            if not end_match or end_match[0] != self.end:
                raise MalformedChatError(f"The text at {text_start} does not end.")
            text = formatted[text_start : end_match.start()]
            turns.append(Turn(unescape(formatted[pos:role_end]), unescape(text)))
            pos = end_match.end()
        return turns

    def _write(self, turn: Turn) -> str:
        return f"{self.start}{turn.role}{self.separator}{turn.text}{self.end}"

    def _reads_back(
        self, escaped_turns: Iterable[Turn], source_turns: Sequence[Turn]
    ) -> bool:
        try:
            return self.parse("".join(map(self._write, escaped_turns))) == list(
                source_turns
            )
        except MalformedChatError:
            return False

    def _escaped(self, turns: Sequence[Turn]) -> Sequence[Turn]:
        """Escape conflicting turns at the narrowest level that lets all turns round-trip."""
        escaped_turns, escape_levels = turns, iter(self._remedies)
        while not self._reads_back(escaped_turns, turns):
            if (patterns := next(escape_levels, None)) is None:
                raise MalformedChatError(
                    "The template's markers clash with each other or the escapes."
                )
            escaped_turns = [
                (
                    escaped
                    if self._reads_back([escaped], [turn])
                    else Turn(*map(_escape, turn, patterns))
                )
                for escaped, turn in zip(escaped_turns, turns)
            ]
        return escaped_turns

    def render(self, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]], int]:
        """Render turns as text that parses back to exactly the same turns. Return the text, the
        span of each turn's content, and the number of escaped turns."""
        escaped_turns = self._escaped(turns)
        segments = list(map(self._write, escaped_turns))
        spans = []
        offset = 0
        for turn, segment in zip(escaped_turns, segments):
            offset += len(segment)
            spans.append(
                (offset - len(self.end) - len(turn.text), offset - len(self.end))
            )
        return (
            "".join(segments),
            spans,
            sum(new != old for new, old in zip(escaped_turns, turns)),
        )


def _split_into_parts(
    rows: Iterator[tuple], part_bytes: int
) -> Iterator[tuple[int | None, int, list[Turn]]]:
    """Chunk sorted turns by conversation and size. Each chunk takes its first turn's ``part``."""
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        first_part, turns, buffered_bytes = 0, [], 0
        for _, part, turn_bytes, role, text in conv_rows:
            if turns and buffered_bytes + turn_bytes > part_bytes:
                yield conv_id, first_part, turns
                turns, buffered_bytes = [], 0
            first_part = first_part if turns else part
            buffered_bytes = buffered_bytes + turn_bytes
            turns.append(Turn(role, text))
        yield conv_id, first_part, turns


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Collection[str] = ("assistant",),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render each conversation as ``text``, with code point ``loss_spans`` for ``loss_roles``.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null id form one
    conversation. Other columns are ignored, and empty input gives empty output. ``n_escaped``
    counts the escaped turns.

    Args:
        turns_df: a DataFrame with ``conv_id``, ``turn``, ``role`` and ``text``.
        part_bytes: a conversation up to this size becomes one row with ``is_whole`` set. A larger
            one is split at turn boundaries into several rows, ordered by ascending ``part``.
    """
    role, text = (utf8(name).cast("string") for name in ("role", "text"))
    normalized_df = turns_df.select(
        col("conv_id").cast("bigint"),
        isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        text.alias("text"),
    )
    turn_bytes = (
        octet_length("role").cast("bigint") + octet_length("text") + _BYTES_PER_TURN
    )
    sizes_df = normalized_df.groupBy("conv_id").agg(F.sum(turn_bytes).alias("bytes"))
    oversized_df = settle(sizes_df.filter(col("bytes") > part_bytes))
    flagged_df = lookup_join(normalized_df, oversized_df, ["conv_id"], nulls_match=True)
    whole_df = flagged_df.filter(isnull("bytes")).drop("bytes").repartition("conv_id")
    split_df = (
        flagged_df.filter(isnotnull("bytes"))
        .drop("bytes")
        .repartitionByRange(*_SORT_COLUMNS)
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, part, turns in _split_into_parts(iter_rows(batches), part_bytes):
            formatted, spans, n_escaped = template.render(turns)
            loss_spans = [
                span for span, turn in zip(spans, turns) if turn.role in loss_roles
            ]
            yield conv_id, part, len(turns), n_escaped, loss_spans, formatted

    def sort_and_format(partitioned_df: DataFrame, is_whole: bool) -> DataFrame:
        part = lit(0) if is_whole else monotonically_increasing_id()
        sorted_df = partitioned_df.sortWithinPartitions(*_SORT_COLUMNS).select(
            "conv_id", part, turn_bytes, "role", "text"
        )
        formatted_df = sorted_df.mapInArrow(
            make_arrow_mapper(render_partition, FORMATTED_SCHEMA), FORMATTED_SCHEMA
        )
        return formatted_df.withColumn("is_whole", lit(is_whole))

    return sort_and_format(whole_df, True).union(sort_and_format(split_df, False))


def order_conversation_parts(formatted_df: DataFrame) -> DataFrame:
    """Make each conversation's parts consecutive. Unsplit conversations are not shuffled."""
    split_df = formatted_df.filter("NOT is_whole").repartition("conv_id")
    return formatted_df.filter("is_whole").union(
        split_df.sortWithinPartitions("conv_id", "part")
    )


def parse_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse rows into turns: ``conv_id``, ``part``, zero-based ``turn``, ``role`` and ``text``.

    Text that does not follow the template fails the job with ``MalformedChatError``.
    """
    schema = "conv_id bigint, part bigint, turn bigint, role string, text string"

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, part, text in iter_rows(batches):
            for turn_index, turn in enumerate(template.parse(text or "")):
                yield conv_id, part, turn_index, *turn

    texts_df = formatted_df.select("conv_id", "part", "text")
    return texts_df.mapInArrow(make_arrow_mapper(parse_partition, schema), schema)

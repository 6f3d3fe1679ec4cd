"""Chat formatting with round-trip validation: rendered text is parsed back and compared with the source turns.

Content that would be parsed incorrectly, such as user text containing the template's markers, is escaped progressively
and re-rendered until the round trip is exact. All other content is left unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotline.llm.frames import integer_divide

# Conversations are split into sections by turn number, and an output row is flushed once it reaches ROW_CHARS.
TURNS_PER_SECTION = 256
ROW_CHARS = 1 << 20

_FORMATTED_SCHEMA = (
    "conv_id long, section long, piece long, n_turns long, n_escaped long, text string, "
    "loss_spans array<struct<start long, end long>>"
)
_DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 64


class Turn(NamedTuple):
    role: str
    text: str


@dataclass(frozen=True)
class ChatTemplate:
    """A chat template with the grammar ``(opening role "\\n" text closing "\\n")*``.

    The reserved characters are ``&``, newline and the first character of each marker; their escape sequence is
    ``&#N;``. The loss mask covers the text of turns whose role is in ``trained_roles``.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    other_markers: tuple[str, ...] = ("<|endoftext|>",)
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        if self.opening == self.closing or any(
            marker[:1] in "&#0123456789;\n" for marker in self.markers
        ):
            raise ValueError(
                "Markers must differ, and cannot be empty or begin with a character of an escape."
            )

    @property
    def markers(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.other_markers

    @cached_property
    def _references(self) -> dict[str, str]:
        return {
            reserved[0]: f"&#{ord(reserved[0])};"
            for reserved in ("&", "\n", *self.markers)
        }

    @cached_property
    def _marker_pattern(self) -> re.Pattern:
        return re.compile(
            f"({'|'.join(map(re.escape, sorted(self.markers, key=len, reverse=True)))})"
        )

    @cached_property
    def _reference_pattern(self) -> re.Pattern:
        return re.compile("|".join(self._references.values()))

    def unescape(self, content: str) -> str:
        return self._reference_pattern.sub(
            lambda match: chr(int(match[0][2:-1])), content
        )

    def parse(self, formatted: str) -> list[Turn] | None:
        """Parse text into turns, or return None if it is malformed. As in a tokenizer, markers match anywhere."""
        prefix, *parts = self._marker_pattern.split(formatted)
        if prefix or len(parts) % 4:
            return None
        turns = []
        for start in range(0, len(parts), 4):
            opening, body, closing, suffix = parts[start : start + 4]
            role, newline, text = body.partition("\n")
            if (opening, newline, closing, suffix) != (
                self.opening,
                "\n",
                self.closing,
                "\n",
            ):
                return None
            turns.append(Turn(self.unescape(role), self.unescape(text)))
        return turns

    def render(self, turn: Turn) -> str:
        return f"{self.opening}{turn.role}\n{turn.text}{self.closing}\n"

    def made_safe(self, turn: Turn) -> Turn:
        """Return the turn with the least escaping needed to round-trip.

        Tries no escaping, then markers, then also text that resembles an escape sequence, then all reserved characters.
        """
        if self.parse(self.render(turn)) == [turn]:
            return turn
        reserved_chars = [char for char in self._references if char != "\n"]
        for conflicts in (
            self.markers,
            [*self.markers, *self._references.values()],
            reserved_chars,
        ):
            escaped = Turn(
                self._escape(turn.role, [*conflicts, "\n"]),
                self._escape(turn.text, conflicts),
            )
            if self.parse(self.render(escaped)) == [turn]:
                return escaped
        raise ValueError(
            "The template's markers are ambiguous: no escaping lets this turn be read back."
        )

    def _escape(self, content: str, conflicts: Iterable[str]) -> str:
        pattern = f"(?s)(?={'|'.join(map(re.escape, conflicts))})."
        return re.sub(pattern, lambda match: self._references[match[0]], content)


def format_chats(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text`` as training text with a loss mask.

    Returns ``conv_id``, ``section``, ``piece``, ``n_turns``, ``n_escaped``, ``text`` and ``loss_spans`` (code point
    offsets into ``text``, end-exclusive). A typical conversation produces one row. A very large one is distributed
    across tasks and split at turn boundaries; concatenate its rows in ``section``, ``piece`` order to reassemble it.

    A null text or role is treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows are all rendered. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    sectioned_df = turns_df.select(
        *(col(name).cast("long").alias(name) for name in ("conv_id", "turn")),
        *(coalesce(name, lit("")).alias(name) for name in Turn._fields),
    ).withColumn("section", integer_divide(col("turn"), TURNS_PER_SECTION))

    def format_section(section_rows: Iterator[dict]) -> Iterator[dict]:
        for piece_idx, turns in enumerate(
            _batch_turns(Turn(row["role"], row["text"]) for row in section_rows)
        ):
            yield {"piece": piece_idx, **_format_turns(turns, template)}

    return _map_sorted_groups(
        sectioned_df,
        ["conv_id", "section"],
        ["turn", *Turn._fields],
        format_section,
        _FORMATTED_SCHEMA,
    )


def digest_chats(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Checksum formatted conversations, to compare a training set with its source without holding either in memory.

    Returns, per ``conv_id``: ``n_turns``, ``turns_sha256`` (of role, newline, text, newline for each parsed turn),
    ``loss_chars`` and ``loss_sha256`` (of the unescaped text in the loss spans), and ``formatted_chars``. A digest must
    be computed sequentially, so each conversation's rows stream through a single task in constant memory.
    """

    def compute_digest(rows: Iterator[dict]) -> Iterator[dict]:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for row in rows:
            text = row["text"]
            if (turns := template.parse(text)) is None:
                raise ValueError(
                    f"Conversation {row['conv_id']} does not follow the template."
                )
            loss_text = "".join(
                template.unescape(text[span["start"] : span["end"]])
                for span in row["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            for name, value in zip(totals, (turns, loss_text, text)):
                totals[name] += len(value)
        yield {
            **totals,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    return _map_sorted_groups(
        formatted_df, ["conv_id"], ["section", "piece"], compute_digest, _DIGEST_SCHEMA
    )


def _map_sorted_groups(
    rows: DataFrame,
    group: list[str],
    sort_cols: list[str],
    work: Callable[[Iterator[dict]], Iterator[dict]],
    output_ddl: str,
) -> DataFrame:
    """Stream each group's sorted rows through ``work`` and add the grouping columns to its output rows."""
    schema = to_arrow_schema(StructType.fromDDL(output_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in batch.to_pylist())
        groups = groupby(records, key=lambda row: {name: row[name] for name in group})
        results = (
            {**key, **row} for key, group_rows in groups for row in work(group_rows)
        )
        while chunk := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return (
        rows.repartition(*group)
        .sortWithinPartitions(*map(asc_nulls_last, group + sort_cols))
        .mapInArrow(map_partition, output_ddl)
    )


def _batch_turns(turns: Iterator[Turn]) -> Iterator[list[Turn]]:
    batch, n_chars = [], 0
    for turn in turns:
        batch.append(turn)
        n_chars += len(turn.role) + len(turn.text) + 1
        if n_chars >= ROW_CHARS:
            yield batch
            batch, n_chars = [], 0
    if batch:
        yield batch


def _format_turns(source: list[Turn], template: ChatTemplate) -> dict:
    escaped_turns = [template.made_safe(turn) for turn in source]
    rendered_turns = [template.render(turn) for turn in escaped_turns]
    spans = []
    length = 0
    for turn, escaped, rendered in zip(source, escaped_turns, rendered_turns):
        length += len(rendered)
        end = length - len(template.closing) - 1
        if turn.role in template.trained_roles:
            spans.append({"start": end - len(escaped.text), "end": end})
    if template.parse(text := "".join(rendered_turns)) != source:
        raise ValueError(
            "The template's markers are ambiguous: turns that parse alone do not parse together."
        )
    n_escaped = sum(turn != escaped for turn, escaped in zip(source, escaped_turns))
    return {
        "n_turns": len(source),
        "n_escaped": n_escaped,
        "text": text,
        "loss_spans": spans,
    }

"""Render canonical turns as training text with a loss mask, and parse them back, using only DataFrame functions.

Turns are ordered by turn number, nulls last, with ties broken by rendered text. Duplicate rows are separate turns, and
all rows with a null id form one conversation. A null role or text is treated as empty, texts are never truncated,
other columns are ignored, and empty input returns no rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from heliotrip.errors import SettingsError
from heliotrip.llm.frames import bind_once
from heliotrip.operators.keyed import HotKeys, join_lookup
from heliotrip.sources.scratch import materialise

# Maximum number of rendered bytes aggregated into a single row (about one million tokens).
MAX_CHAT_BYTES = 4 << 20

_BLOCK_CHARS = 512


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening`, the role, a newline, the text, `closing` and a newline.

    Markers and the `escape` character in a role or text are replaced with the escape character and a digit, as are
    newlines in a role. This prevents turn injection and is fully reversible. The loss mask covers the text of turns
    whose role is in `learnt_roles`. With `learn_closing` it also covers the closing marker, so a model learns to stop.
    """

    opening: str = "<turn>"
    closing: str = "</turn>"
    escape: str = "\N{SYMBOL FOR ESCAPE}"
    learnt_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False

    def __post_init__(self) -> None:
        markers = (self.opening, self.closing)
        if (
            len(self.escape) != 1
            or self.escape in "0123\n"
            or {self.escape, "\n"} & set("".join(markers))
        ):
            raise SettingsError(
                "the escape is one character but no digit, and no marker may hold it or a line break"
            )
        has_overlap = any(
            a.endswith(b[:n])
            for a, b in product(markers, markers)
            for n in range(1, len(b))
        )
        is_nested = self.opening in self.closing or self.closing in self.opening
        if has_overlap or is_nested or any(marker[0].isdigit() for marker in markers):
            raise SettingsError(
                "markers must not overlap each other or themselves, or start with a digit"
            )

    def escaped(self, text: Column, *, is_role: bool = False) -> Column:
        """Escape all control strings in a text or role."""
        codes = self._codes() if is_role else self._codes()[:-1]
        return reduce(
            lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])), codes, text
        )

    def unescaped(self, text: Column) -> Column:
        """Restore the control strings replaced by `escaped`."""
        return reduce(
            lambda acc, pair: replace(acc, lit(pair[1]), lit(pair[0])),
            self._codes()[::-1],
            text,
        )

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted text back into an array of (`role`, `text`) structs."""

        def parse_turn(turn: Column) -> Column:
            header = substring_index(turn, "\n", 1)
            role = substr(header, lit(len(self.opening) + 1))
            text = substr(turn, length(header) + 2)
            return struct(
                self.unescaped(role).alias("role"), self.unescaped(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.closing) + "\n"), ""),
            parse_turn,
        )

    def masked_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the text covered by the loss mask, concatenated and unescaped.

        Spark locates a code point by scanning from the start of the string, so extracting every span of a long
        conversation would take quadratic time. Instead, the text is split once into fixed-size blocks, and each span
        scans only the blocks it overlaps.
        """

        def extract_span(blocks: Column, span: Column) -> Column:
            block_indices = sequence(
                *(
                    (bound / _BLOCK_CHARS).cast("int")
                    for bound in (span.start, span.end)
                )
            )
            block_text = array_join(
                transform(block_indices, lambda idx: get(blocks, idx)), ""
            )
            return substr(
                block_text, span.start % _BLOCK_CHARS + 1, span.end - span.start
            )

        blocks_expr = regexp_extract_all(
            formatted, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0
        )
        span_texts = bind_once(
            blocks_expr,
            lambda blocks: transform(
                loss_spans, lambda span: extract_span(blocks, span)
            ),
        )
        return self.unescaped(array_join(span_texts, ""))

    def _codes(self) -> list[tuple[str, str]]:
        controls = (self.escape, self.opening, self.closing, "\n")
        return [
            (control, f"{self.escape}{idx}") for idx, control in enumerate(controls)
        ]


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_bytes: int = MAX_CHAT_BYTES,
) -> DataFrame:
    """Render rows (`conv_id`, `turn`, `role`, `text`) as `conv_id`, `whole`, `turn`, `formatted` and `loss_spans`.

    For each span, the loss mask covers `formatted[start:end]`. Each conversation becomes a single row with `whole` set
    to true and its first turn number. Conversations larger than `max_bytes` are never aggregated in one task: they keep
    one row per turn, and concatenating those rows in order gives the same text. `turns` is read once to compute
    conversation sizes and again to render them.
    """
    rendered = _render_turns(turns, template)
    chat_sizes = rendered.groupBy("key").agg(
        F.sum(octet_length("formatted")).alias("bytes")
    )
    oversized = materialise(
        chat_sizes.where(col("bytes") > max_bytes).select("key"), "long-chats"
    )
    if oversized.isEmpty():
        return _aggregate_conversations(rendered)

    join_oversized = partial(
        join_lookup,
        rendered,
        oversized,
        "key",
        spread_by="formatted",
        hot=HotKeys(rendered, ["key"]),
    )
    spans = array_compact(array(_loss_span(lit(0)))).alias("loss_spans")
    per_turn_df = join_oversized("left_semi").select(
        "key.conv_id", lit(False).alias("whole"), "turn", "formatted", spans
    )
    return _aggregate_conversations(join_oversized("left_anti")).unionByName(
        per_turn_df
    )


def _render_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each turn separately, with a `learnt` flag and the `start` and `end` of its loss span.

    The join key wraps `conv_id` in a struct to make joins null-safe.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    parts = turns.select(
        struct("conv_id").alias("key"),
        col("turn").cast("long").alias("turn"),
        role.isin(*template.learnt_roles).alias("learnt"),
        concat(
            lit(template.opening), template.escaped(role, is_role=True), lit("\n")
        ).alias("head"),
        template.escaped(text).alias("body"),
    )
    return parts.select(
        "key",
        "turn",
        "learnt",
        concat("head", "body", lit(template.closing + "\n")).alias("formatted"),
        length("head").alias("start"),
        (
            length("head")
            + length("body")
            + template.learn_closing * len(template.closing)
        ).alias("end"),
    )


def _loss_span(offset: Column) -> Column:
    bounds = ((offset + col(name)).cast("int").alias(name) for name in ("start", "end"))
    return when(col("learnt"), struct(*bounds))


def _aggregate_conversations(rendered: DataFrame) -> DataFrame:
    turn_window = Window.partitionBy("key").orderBy(asc_nulls_last("turn"), "formatted")
    cumulative_length = F.sum(length("formatted")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = rendered.withColumn(
        "offset", cumulative_length - length("formatted")
    )
    chats = with_offsets.groupBy("key").agg(
        F.min("turn").alias("turn"),
        array_join(
            sort_array(collect_list(struct("offset", "formatted"))).formatted, ""
        ).alias("formatted"),
        sort_array(collect_list(_loss_span(col("offset")))).alias("loss_spans"),
    )
    return chats.select(
        "key.conv_id", lit(True).alias("whole"), "turn", "formatted", "loss_spans"
    )

"""Normalise chat records in different layouts to canonical turns, using only DataFrame functions.

A layout maps record fields to turns. A record's fingerprint is the hash of its nested field paths, restricted to those
that the layouts reference, and a lookup table embedded in the query plan maps fingerprints to layouts. A record with
an unknown fingerprint, such as a row from a table with the union of several layouts' columns, falls back to the first
layout whose required fields are all non-null, or else the first whose required fields are all present and partly
populated. Mixed layouts are therefore converted in a single pass, without a join or shuffle.

Records are either table rows or JSON strings in a single column. Fields that no layout references are ignored. Records
that match no layout, including malformed JSON, produce no turns and are counted by `summarise_layouts`. A null role or
text is treated as empty, a null id or turn number stays null, duplicate records produce duplicate turns, and empty
input returns no rows. If column names are duplicated, the first column is used. Values of types with no JSON
equivalent are cast to strings.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import combinations
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    is_variant_null,
    lit,
    nullif,
    sha2,
    struct,
    substring,
    to_variant_object,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from heliotrip.errors import SettingsError
from heliotrip.llm.frames import nested_literal

_FINGERPRINT_DIGITS = 16


@dataclass(frozen=True)
class TurnMapping:
    """A rule that builds one turn with a fixed `role` from `required` and `optional` fields, separated by blank lines.

    A turn with no required fields is omitted if its text is empty.
    """

    role: str
    required: Sequence[str] = ()
    optional: Sequence[str] = ()

    def turns(self, record: Column) -> Column:
        """Return an array with this turn's (`role`, `text`) struct, or an empty array if the turn is omitted."""
        fields = (
            nullif(_extract_text(record, path), lit(""))
            for path in (*self.required, *self.optional)
        )
        turns = array(_make_turn_struct(lit(self.role), concat_ws("\n\n", *fields)))
        return turns if self.required else F.filter(turns, lambda turn: turn.text != "")


@dataclass(frozen=True)
class MessageListMapping:
    """A rule that builds one turn per message in the list at `path`, from the fields named by `role` and `text`.

    If `path` is None, the record itself is treated as a single message.
    """

    path: str | None
    role: str
    text: str
    optional = ()

    @property
    def required(self) -> list[str]:
        """The full paths of the role and text fields."""
        return [
            f"{self.path}[].{name}" if self.path else name
            for name in (self.role, self.text)
        ]

    def turns(self, record: Column) -> Column:
        """Return an array with one (`role`, `text`) struct per message."""
        messages = (
            try_variant_get(record, f"$.{self.path}", "array<variant>")
            if self.path
            else array(record)
        )
        return transform(
            messages,
            lambda message: _make_turn_struct(
                _extract_text(message, self.role), _extract_text(message, self.text)
            ),
        )


@dataclass(frozen=True)
class ChatLayout:
    """A mapping from one record schema to turns.

    `roles` maps source role names to canonical ones. If a conversation spans multiple records, `order` names the field
    that holds the turn number.
    """

    name: str
    rules: Sequence[TurnMapping | MessageListMapping]
    roles: Mapping[str, str] = field(default_factory=dict)
    order: str | None = None

    @property
    def required(self) -> list[str]:
        """The field paths that every record in this layout must have."""
        return [path for rule in self.rules for path in rule.required]

    @property
    def optional(self) -> list[str]:
        """The additional field paths that a record in this layout may have."""
        return [path for rule in self.rules for path in rule.optional] + (
            [self.order] if self.order else []
        )

    def fingerprints(self, known_paths: Collection[str]) -> Iterator[str]:
        """Yield a fingerprint for every combination of optional fields. A nested path implies its ancestor paths."""
        for count in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, count):
                paths = (*self.required, *optional_paths)
                ancestors = (
                    path
                    for path in known_paths
                    if any(
                        child.startswith((f"{path}.", f"{path}[")) for child in paths
                    )
                )
                yield hashlib.sha256(
                    " ".join(sorted({*paths, *ancestors})).encode()
                ).hexdigest()[:_FINGERPRINT_DIGITS]

    def turns(self, record: Column) -> Column:
        """Return the record's turns as an array of (`turn`, `role`, `text`) structs, where `turn` is the turn number."""
        turn_offset = (
            try_variant_get(record, f"$.{self.order}", "long")
            if self.order
            else lit(0).cast("long")
        )
        role_aliases = nested_literal(dict(self.roles), "map<string, string>")

        def normalise_turn(turn: Column, index: Column) -> Column:
            role = coalesce(try_element_at(role_aliases, turn.role), turn.role)
            return struct(
                (turn_offset + index).alias("turn"),
                role.alias("role"),
                turn.text.alias("text"),
            )

        return transform(
            concat(*(rule.turns(record) for rule in self.rules)), normalise_turn
        )


_SYSTEM_TURN = TurnMapping("system", optional=["system", "system_prompt"])
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

# Common layouts in public instruction and chat datasets, most specific first.
LAYOUTS = (
    ChatLayout("turn rows", [MessageListMapping(None, "role", "text")], order="turn"),
    ChatLayout(
        "messages",
        [_SYSTEM_TURN, MessageListMapping("messages", "role", "content")],
        _ROLE_ALIASES,
    ),
    ChatLayout(
        "from and value",
        [_SYSTEM_TURN, MessageListMapping("conversations", "from", "value")],
        _ROLE_ALIASES,
    ),
    ChatLayout(
        "contents and parts",
        [_SYSTEM_TURN, MessageListMapping("contents", "role", "parts")],
        _ROLE_ALIASES,
    ),
    ChatLayout(
        "prompt messages",
        [
            MessageListMapping("prompt", "role", "content"),
            MessageListMapping("completion", "role", "content"),
        ],
    ),
    ChatLayout(
        "instruction",
        [
            _SYSTEM_TURN,
            TurnMapping("user", ["instruction"], ["input"]),
            TurnMapping("assistant", ["output"]),
        ],
    ),
    ChatLayout(
        "context",
        [
            _SYSTEM_TURN,
            TurnMapping("user", ["instruction"], ["context"]),
            TurnMapping("assistant", ["response"]),
        ],
    ),
    ChatLayout(
        "completion",
        [
            _SYSTEM_TURN,
            TurnMapping("user", ["prompt"]),
            TurnMapping("assistant", ["completion"]),
        ],
    ),
    ChatLayout(
        "response",
        [
            _SYSTEM_TURN,
            TurnMapping("user", ["prompt"]),
            TurnMapping("assistant", ["response"]),
        ],
    ),
    ChatLayout(
        "question",
        [
            _SYSTEM_TURN,
            TurnMapping("user", ["question"]),
            TurnMapping("assistant", ["answer"]),
        ],
    ),
)


def normalise_turns(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    json_column: str | None = None,
) -> DataFrame:
    """Return one row (`conv_id`, `turn`, `role`, `text`) per turn. `records` must have a `conv_id` column."""
    turn_exprs = (
        when(col("layout") == layout.name, layout.turns(col("record")))
        for layout in layouts
    )
    return _detect_layouts(records, layouts, json_column).select(
        "conv_id", inline(coalesce(*turn_exprs))
    )


def summarise_layouts(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    json_column: str | None = None,
) -> DataFrame:
    """Return `paths`, `n_records` and the minimum `conv_id` per `fingerprint` and `layout` (null if unmatched)."""
    grouped = _detect_layouts(records, layouts, json_column).groupBy(
        "fingerprint", "layout", "paths"
    )
    return grouped.agg(
        F.count("*").alias("n_records"), F.min("conv_id").alias("conv_id")
    )


def _detect_layouts(
    records: DataFrame, layouts: Sequence[ChatLayout], json_column: str | None
) -> DataFrame:
    """Return each `record` as a variant, with its `conv_id`, known `paths`, `fingerprint` and detected `layout`."""
    if not layouts or len({layout.name for layout in layouts if layout.required}) < len(
        layouts
    ):
        raise SettingsError("every layout needs a name of its own and a required field")
    known_paths = sorted(
        {path for layout in layouts for path in (*layout.required, *layout.optional)}
    )
    layout_by_fingerprint = {
        digest: layout.name
        for layout in reversed(layouts)
        for digest in layout.fingerprints(known_paths)
    }

    def get_field(path: str) -> Column:
        """Extract the variant at `path`, inspecting only the first element of any list.

        A null field returns a variant null, while a missing field returns SQL NULL.
        """
        return try_variant_get("record", f"$.{path.replace('[]', '[0]')}", "variant")

    def is_populated(path: str) -> Column:
        return get_field(path).isNotNull() & ~is_variant_null(get_field(path))

    def match_populated(layout: ChatLayout) -> Column:
        return when(reduce(and_, map(is_populated, layout.required)), layout.name)

    def match_partly_populated(layout: ChatLayout) -> Column:
        has_required = reduce(
            and_, (get_field(path).isNotNull() for path in layout.required)
        )
        return when(
            has_required
            & reduce(
                or_, map(is_populated, filter(None, [*layout.required, layout.order]))
            ),
            layout.name,
        )

    exact_match = try_element_at(
        nested_literal(layout_by_fingerprint, "map<string, string>"), col("fingerprint")
    )
    return (
        _as_variants(records, known_paths, json_column)
        .withColumn(
            "paths",
            concat_ws(
                " ", *(when(get_field(path).isNotNull(), path) for path in known_paths)
            ),
        )
        .withColumn(
            "fingerprint", substring(sha2("paths", 256), 1, _FINGERPRINT_DIGITS)
        )
        .withColumn(
            "layout",
            coalesce(
                exact_match,
                *map(match_populated, layouts),
                *map(match_partly_populated, layouts),
            ),
        )
    )


def _as_variants(
    records: DataFrame, known_paths: Collection[str], json_column: str | None
) -> DataFrame:
    """Return `conv_id` and a variant `record` per row. Unused columns are renamed first to avoid ambiguous references."""
    source_columns = (
        {json_column}
        if json_column
        else {re.split(r"[.\[]", path)[0] for path in known_paths}
    )
    columns = records.columns
    used_indices = {
        columns.index(name) for name in columns if name in {"conv_id", *source_columns}
    }
    records = records.toDF(
        *(
            name if idx in used_indices else f"_unused_{idx}"
            for idx, name in enumerate(columns)
        )
    )
    if json_column:
        return records.select(
            "conv_id", try_parse_json(col(json_column)).alias("record")
        )
    fields = (
        col(f.name).cast(_to_variant_compatible_type(f.dataType)).alias(f.name)
        for f in records.schema
        if f.name in source_columns
    )
    return records.select("conv_id", to_variant_object(struct(*fields)).alias("record"))


def _to_variant_compatible_type(data_type: DataType) -> DataType:
    """Return the closest variant-compatible type. Map keys and non-numeric scalars become strings."""
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(f.name, _to_variant_compatible_type(f.dataType))
                    for f in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_to_variant_compatible_type(data_type.elementType))
        case MapType():
            return MapType(
                StringType(), _to_variant_compatible_type(data_type.valueType)
            )
        case NumericType() | VariantType():
            return data_type
        case _:
            return StringType()


def _extract_text(record: Column, path: str) -> Column:
    """Extract a field as a string. For a list of content parts, join their `text` values with newlines."""
    parts = try_variant_get(record, f"$.{path}", "array<struct<text: string>>")
    return coalesce(
        array_join(parts.text, "\n"),
        try_variant_get(record, f"$.{path}", "string"),
        lit(""),
    )


def _make_turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))

"""Tests for chat layouts and templates. All conversations are synthetic."""

import json
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from heliotrip.errors import SettingsError
from heliotrip.llm.chat_format import ChatTemplate, format_chats
from heliotrip.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    MessageListMapping,
    TurnMapping,
    normalise_turns,
    summarise_layouts,
)
from tests.llm.corpora import to_multiset, add_conflicting_columns, generate_text
from tests.rows import table

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
EXCHANGE = [("user", "Q"), ("assistant", "A")]
ASKED = {"role": "user", "content": "Q"}
ANSWERED = {"role": "assistant", "content": "A"}
RECORDS = [
    (
        {
            "messages": [{"role": "system", "content": "S"}, ASKED, ANSWERED],
            "rating": 5,
        },
        [("system", "S"), *EXCHANGE],
    ),
    (
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "Q"}, {"image": 1}, {"text": "R"}],
                }
            ]
        },
        [("user", "Q\nR")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        EXCHANGE,
    ),
    (
        {
            "contents": [
                {"role": "user", "parts": [{"text": "Q"}]},
                {"role": "model", "parts": [{"text": "A"}]},
            ]
        },
        EXCHANGE,
    ),
    ({"prompt": [ASKED], "completion": [ANSWERED]}, EXCHANGE),
    (
        {"output": "A", "input": "I", "instruction": "Q"},
        [("user", "Q\n\nI"), ("assistant", "A")],
    ),
    ({"instruction": "Q", "context": "", "response": "A"}, EXCHANGE),
    ({"prompt": "Q", "completion": None}, [("user", "Q"), ("assistant", "")]),
    (
        {"system_prompt": "S", "prompt": "Q", "response": "A"},
        [("system", "S"), *EXCHANGE],
    ),
    ({"question": "Q", "answer": 42}, [("user", "Q"), ("assistant", "42")]),
    ({"turn": 0, "role": "human", "text": "Q"}, [("human", "Q")]),
    (
        {"prompt": "Q", "messages": [ASKED, ANSWERED, None], "instruction": None},
        [*EXCHANGE, ("", "")],
    ),
    ({"title": "not a chat"}, []),
    ({"prompt": "Q"}, []),
    ({"messages": []}, []),
]


def make_json_records_df():
    lines = [*(json.dumps(record) for record, _ in RECORDS), '{"prompt": ', "", None]
    return add_conflicting_columns(
        table("conv_id bigint, line string", enumerate(lines))
    )


def collect_chats(chats, template=ChatTemplate()):
    turns = template.read_turns(col("formatted"))
    loss_text = template.masked_text(col("formatted"), col("loss_spans"))
    return {
        row[0]: ([*map(tuple, row[1])], row[2])
        for row in chats.select("conv_id", turns, loss_text).collect()
    }


def test_normalises_mixed_layouts_to_canonical_turns():
    expected = [
        (conv_id, i, *turn)
        for conv_id, (_, turns) in enumerate(RECORDS)
        for i, turn in enumerate(turns)
    ]
    assert to_multiset(
        normalise_turns(make_json_records_df(), json_column="line")
    ) == to_multiset(expected)


def test_summary_maps_fingerprints_to_layouts_and_counts_unmatched_records():
    summary = summarise_layouts(make_json_records_df(), json_column="line").collect()
    assert {row.layout for row in summary} == {
        None,
        *(layout.name for layout in LAYOUTS),
    }
    assert len({row.fingerprint for row in summary}) == len(summary)
    assert {row.paths: row.n_records for row in summary if row.layout is None} == {
        "": 5,
        "prompt": 1,
    }


def test_normalises_typed_table_with_mixed_layouts_and_nested_fields(spark):
    schema = "conv_id long, data struct<log: array<struct<who: string, said: string>>>, q struct<body: string>"
    records = spark.createDataFrame(
        [(1, ([("u", "Q")],), None), (2, None, ("R",)), (3, None, None)], schema
    )
    layouts = [
        ChatLayout(
            "log", [MessageListMapping("data.log", "who", "said")], {"u": "user"}
        )
    ]
    layouts.append(ChatLayout("ticket", [TurnMapping("x", ["q.body"])]))
    assert to_multiset(
        normalise_turns(add_conflicting_columns(records), layouts)
    ) == to_multiset([(1, 0, "user", "Q"), (2, 0, "x", "R")])


def test_preserves_turns_when_columns_collide_with_other_layouts():
    rows = [
        (1, 0, "user", "Q"),
        (1, 1, "assistant", None),
        (1, 2, None, "A"),
        (1, 3, None, None),
    ]
    extra_columns = [
        "map(1, 2) AS context",
        "array(struct(interval 1 day, NULL)) AS response",
        "1 AS input",
        "2 AS input",
    ]
    records = table(TURNS_SCHEMA, rows).selectExpr(
        "*", *extra_columns, "'other' AS TEXT", "'other' AS role"
    )
    assert to_multiset(normalise_turns(records)) == to_multiset(
        (1, i, role or "", text or "") for _, i, role, text in rows
    )


def test_normalises_null_type_text_column_to_empty_strings():
    records = table(TURNS_SCHEMA, [(1, 0, "user")]).withColumn("text", lit(None))
    assert to_multiset(normalise_turns(records)) == to_multiset([(1, 0, "user", "")])


def test_template_produces_expected_text_and_loss_mask():
    turns = table(
        TURNS_SCHEMA, [(1, 1, "assistant", "😀 </turn>"), (1, 0, "user", "Q")]
    )
    (chat,) = format_chats(turns, ChatTemplate(learn_closing=True)).collect()
    assert chat.formatted == "<turn>user\nQ</turn>\n<turn>assistant\n😀 ␛2</turn>\n"
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "😀 ␛2</turn>"
    ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "<|im_end|>", "\\")]
)
def test_escaping_prevents_turn_injection_and_round_trips(template):
    fragments = [
        "",
        template.opening,
        template.closing,
        template.escape,
        "0",
        "2",
        "3",
        "\n",
        "é😀",
    ]
    fragments += [template.closing[:3], template.closing[3:]]
    texts = ["".join(combination) for combination in product(fragments, repeat=3)]
    chats = {
        n: [(text, text), ("assistant", text), ("assistant", texts[n - 1])]
        for n, text in enumerate(texts)
    }
    rows = [(n, i, *turn) for n, turns in chats.items() for i, turn in enumerate(turns)]
    formatted = format_chats(normalise_turns(table(TURNS_SCHEMA, rows[::-1])), template)
    assert collect_chats(formatted, template) == {
        n: (turns, texts[n] + texts[n - 1]) for n, turns in chats.items()
    }
    markers = (template.opening, template.closing)
    assert {
        row.formatted.count(marker) for row in formatted.collect() for marker in markers
    } == {3}


def test_handles_nulls_ties_duplicates_and_long_texts():
    long_text = generate_text(1, 60_000)
    rows = [
        (1, None, "user", "last"),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (1, -1, None, None),
    ]
    rows += [(2, 0, "assistant", "again")] * 2 + [
        (None, 0, "assistant", long_text),
        (3, None, None, None),
    ]
    assert collect_chats(
        format_chats(
            add_conflicting_columns(
                normalise_turns(add_conflicting_columns(table(TURNS_SCHEMA, rows)))
            )
        )
    ) == {
        1: ([("", ""), ("user", "a"), ("user", "b"), ("user", "last")], ""),
        2: ([("assistant", "again")] * 2, "againagain"),
        3: ([("", "")], ""),
        None: ([("assistant", long_text)], long_text),
    }


def test_loss_mask_round_trips_for_conversation_with_many_turns():
    texts = [f"é😀\r\n{n}" * (n % 3) for n in range(40_000)] + ["Q", "a😀" * 5000]
    turns = [(EXCHANGE[n % 2][0], text) for n, text in enumerate(texts)]
    chats = format_chats(
        table(TURNS_SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)])
    )
    assert collect_chats(chats) == {1: (turns, "".join(texts[1::2]))}


def test_oversized_conversation_yields_one_row_per_turn_with_same_text():
    turns = table(
        TURNS_SCHEMA,
        [
            (n if n % 3 else None, n, EXCHANGE[n % 2][0], generate_text(n, 5))
            for n in range(300)
        ],
    )
    expected = {row.conv_id: row for row in format_chats(turns).collect()}
    rows = format_chats(turns, max_bytes=1000).orderBy("turn").collect()
    per_turn_rows = [row for row in rows if not row.whole]
    assert [row for row in rows if row.whole] == [
        expected[n] for n in range(300) if n % 3
    ]
    assert (
        len(per_turn_rows) == 100
        and "".join(row.formatted for row in per_turn_rows) == expected[None].formatted
    )

    def extract_loss_texts(chats):
        return [
            chat.formatted[start:end]
            for chat in chats
            for start, end in chat.loss_spans
        ]

    assert extract_loss_texts(per_turn_rows) == extract_loss_texts([expected[None]])


def test_handles_empty_input_and_plans_one_shuffle_without_udfs_or_joins(spark):
    assert format_chats(normalise_turns(table(TURNS_SCHEMA, []))).collect() == []
    records = spark.range(3).selectExpr(
        "id AS conv_id", "string(id) AS prompt", "'A' AS completion"
    )
    plan = (
        format_chats(normalise_turns(records))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Join")
    )


@pytest.mark.parametrize(
    "settings",
    [{"closing": "###"}, {"escape": "<"}, {"opening": "turn"}, {"opening": ""}],
)
def test_rejects_template_that_cannot_round_trip(settings):
    with pytest.raises(SettingsError):
        ChatTemplate(**settings)

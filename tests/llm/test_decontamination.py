"""Tests for benchmark decontamination, checked against a brute-force n-gram lookup."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heliotrip.errors import SettingsError
from heliotrip.llm import arrays
from heliotrip.llm.aho_corasick import Automaton
from heliotrip.llm.decontamination import (
    Benchmark,
    drop_contaminated,
    find_contamination,
)
from heliotrip.llm.shared_files import SharedFile
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (2, generate_text(1, 40)),
    (10, generate_text(1, 25)),
    (11, generate_text(2, 300)),
    (12, "One"),
    (12, "tiny item"),
    (13, "?!"),
]
BENCHMARK_ITEMS += [
    (14, None),
    (None, generate_text(3, 10)),
    (2, generate_text(1, 40)),
    (15, " ".join(generate_text(2, 300).split()[100:103])),
]


def make_benchmark(spark, items=BENCHMARK_ITEMS, **options):
    return Benchmark(
        add_conflicting_columns(make_docs_df(spark, items, ["item_id", "text"])),
        **options,
    )


def test_hits_match_brute_force(spark):
    texts = [
        f"{generate_text(50, 9)} {generate_text(1, 30).replace('w', 'W').replace(' ', ', ')} end",
        generate_text(1, 9),
        generate_text(2, 300),
    ]
    texts += [
        f"{generate_text(3, 10)} {generate_text(3, 10)}",
        "a tiny",
        "item",
        "tiny items",
        "a TINY\n\titem.",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    docs = add_conflicting_columns(make_docs_df(spark, rows, partitions=1))
    actual = find_contamination(docs, make_benchmark(spark)).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        brute_force.compute_contamination(rows, BENCHMARK_ITEMS)
    )


def test_large_benchmark_uses_single_scan_without_materialising_documents(
    spark, tmp_path
):
    items = [(n, generate_text(n, 100, 10**18)) for n in range(4500)]
    assert sum(len(text) for _, text in items) > 4 << 20
    rows = [
        (n, f"{generate_text(-n, 20)} {generate_text(50 * n, n % 20, 10**18)}")
        for n in range(120)
    ]
    make_docs_df(spark, rows).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    result_df = find_contamination(docs, make_benchmark(spark, items))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Scan") == plan.count("ArrowEvalPython") == 1
        and result_df.inputFiles() == docs.inputFiles()
    )
    assert to_multiset(row[:4] for row in result_df.collect()) == to_multiset(
        brute_force.compute_contamination(rows, items)
    )


def test_rejects_benchmark_exceeding_max_bytes(spark):
    with pytest.raises(SettingsError, match="raise max_bytes"):
        find_contamination(
            make_docs_df(spark, []), make_benchmark(spark, max_bytes=600)
        )


def test_shared_file_is_memory_mapped_with_small_pickled_handle(spark):
    shared_file = SharedFile(
        spark,
        {"numbers": np.arange(1_000_001), "words": pa.array(["a", None, "é"])},
        "test",
    )
    value = shared_file.mapped()
    assert value["numbers"][-1] == 1_000_000 and value["words"].to_pylist() == [
        "a",
        None,
        "é",
    ]
    assert (
        not value["numbers"].flags.writeable and len(pickle.dumps(shared_file)) < 2000
    )


def test_spans_index_original_text_and_include_answer_matches(spark):
    items = spark.createDataFrame(
        [("q1", "Où est la gare?", "près d'ici")], ["item_id", "question", "answer"]
    )
    text = "😀 ñ… so: Où  EST -- la Gare! Très près d'ici."
    (row,) = find_contamination(
        make_docs_df(spark, [(1, text)]), Benchmark(items, ["question", "answer"])
    ).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "Où  EST -- la Gare",
        "près d'ici",
    ]


def test_drops_only_contaminated_documents(spark):
    clean_rows = [(1, generate_text(1, 9)), (None, None), (3, ""), (3, "")]
    result_df = drop_contaminated(
        add_conflicting_columns(
            make_docs_df(spark, [*clean_rows, (4, generate_text(1, 10))])
        ),
        make_benchmark(spark),
    )
    assert to_multiset(result_df) == to_multiset(
        add_conflicting_columns(make_docs_df(spark, clean_rows))
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], BENCHMARK_ITEMS), ([(1, "some words")], [])]
)
def test_empty_tables(spark, rows, items):
    result_df = find_contamination(
        make_docs_df(spark, rows), make_benchmark(spark, items)
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, 2, 0, [], []) for doc_id, _ in rows
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=6), min_size=1, max_size=8
    ),
    st.integers(0, 999),
)
def test_automaton_finds_all_occurrences(patterns, seed):
    text = (
        np.random.default_rng(seed)
        .choice([-1, 0, 1, 2], 600, p=[0.005, 0.6, 0.3, 0.095])
        .tolist()
    )
    lengths = np.array(list(map(len, patterns)))
    automaton = Automaton(
        np.concatenate(patterns), arrays.lengths_to_offsets(lengths)[:-1], lengths
    )
    expected = {
        (start + len(pattern) - 1, state)
        for pattern, state in zip(patterns, automaton.pattern_states)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    }
    assert sorted(zip(*automaton.scan(np.array(text)))) == sorted(expected)

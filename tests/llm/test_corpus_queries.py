"""Tests for the built-in corpus queries and the pipeline, using the sample tables."""

import hashlib
import re
import shutil
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

import corpus_pipeline
from heliotrip.llm import quality, queries
from heliotrip.llm.frames import read_table
from heliotrip.sources.scratch import materialise
from tests.llm import brute_force
from tests.llm.corpora import (
    to_multiset,
    add_conflicting_columns,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def sql(folder):
    connection = duckdb.connect()
    for name in ("documents", "labels", "benchmark", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'"
        )
    return lambda statement: connection.execute(statement).fetchall()


@pytest.fixture(scope="module")
def docs(sql):
    return sql("SELECT doc_id, text FROM documents ORDER BY doc_id")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "name",
    ["similar_documents", "near_duplicates", "benchmark_overlap", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, folder, sql, name):
    def round_floats(rows):
        return to_multiset(
            [round(value, 5) if isinstance(value, float) else value for value in row]
            for row in rows
        )

    assert round_floats(
        getattr(queries, name)(spark, folder).collect()
    ) == round_floats(sql(queries.get_reference_sql(name)))


def test_shard_sizes_are_balanced(spark, folder, docs):
    sizes = dict(
        queries.shard_placements(spark, folder).groupBy("shard").sum("size").collect()
    )
    assert sorted(sizes) == list(range(16)) and max(sizes.values()) < 1.01 * min(
        sizes.values()
    )
    assert sum(sizes.values()) == sum(len(text.encode()) + 1 for _, text in docs)


def test_quality_model_is_accurate_on_holdout_set(spark, folder, sql):
    labels = dict(sql("SELECT doc_id, quality FROM labels"))
    rows = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) > 0.97


def test_holdout_labels_do_not_leak_into_scores(spark, folder, tmp_path):
    shutil.copy(f"{folder}/documents.parquet", tmp_path)
    flipped_label = expr(
        "if(crc32(binary(string(doc_id))) % 5 = 0, 1 - quality, quality)"
    )
    read_table(spark, folder, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        queries.quality_scores(spark, folder)
    )


def test_token_files_match_reference_tokenizer(spark, folder, docs):
    ids = [
        np.array([*token_ids, 0], "<u4")
        for token_ids in brute_force.encode_with_reference_tokenizer(
            [text for _, text in docs]
        )
    ]
    expected = zip(
        dict(docs),
        np.cumsum([0, *map(len, ids)]).tolist(),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert to_multiset(queries.token_file_contents(spark, folder)) == to_multiset(
        expected
    )


def test_repeated_passages_match_brute_force(spark, folder, docs):
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            sha256(brute_force.apply_removal_mask(text, mask)),
        )
        for (doc_id, text), mask in brute_force.compute_removal_masks(docs).items()
    ]
    assert to_multiset(queries.repeated_passages(spark, folder)) == to_multiset(
        expected
    )


def test_bpe_round_trip_matches_tiktoken(spark, folder, docs):
    ids = [
        np.array(brute_force.tiktoken_encoding().encode_ordinary(text), "<u4")
        for _, text in docs
    ]
    expected = [
        (doc_id, len(token_ids), sha256(token_ids), sha256(text.encode()))
        for (doc_id, text), token_ids in zip(docs, ids)
    ]
    assert to_multiset(queries.bpe_round_trip(spark, folder)) == to_multiset(expected)


def test_detects_licences_without_false_positives(spark, folder, docs):
    phrases = {
        "Apache License": "Apache",
        "MIT License": "MIT",
        "General Public License": "GPL",
    }
    phrases |= {"CC BY-NC": "CC-BY-NC", "All rights reserved": "proprietary"}
    expected = [
        (
            doc_id,
            next(
                (name for phrase, name in phrases.items() if phrase in text), "unknown"
            ),
        )
        for doc_id, text in docs
    ]
    assert to_multiset(
        queries.document_licences(spark, folder).select("doc_id", "licence")
    ) == to_multiset(expected)


def test_each_stage_processes_previous_stage_output(spark, folder, sql):
    tables = [read_table(spark, folder, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(materialise(stage(spark, tables[-1], folder), name))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    raw, filtered, deduplicated, trimmed, decontaminated = (
        list(to_multiset(table.select("doc_id", "text"))) for table in tables[:-1]
    )

    confusion_matrix = Counter(
        (label, doc_id in dict(filtered))
        for doc_id, label in sql("SELECT doc_id, quality FROM labels")
    )
    assert confusion_matrix[1, False] + confusion_matrix[
        0, True
    ] < 0.01 * confusion_matrix.total() and set(filtered) < set(raw)
    assert set(dict(deduplicated)) == {
        component_id
        for _, _, component_id in brute_force.find_near_duplicate_groups(filtered)
    }
    trimmed_bytes = {
        row[0]: brute_force.apply_removal_mask(row[1], mask)
        for row, mask in brute_force.compute_removal_masks(deduplicated).items()
    }
    assert dict(trimmed) == {
        doc_id: data.decode(errors="ignore")
        for doc_id, data in trimmed_bytes.items()
        if data
    }
    assert tables[3].where("n_chars != length(text)").isEmpty()
    hits = brute_force.compute_contamination(
        trimmed, sql("SELECT item_id, text FROM benchmark")
    )
    assert (
        set(dict(decontaminated))
        == {doc_id for doc_id, _, n_hit, _ in hits if not n_hit}
        != set(dict(trimmed))
    )
    encoded = to_multiset(
        (doc_id, brute_force.tiktoken_encoding().encode_ordinary(text))
        for doc_id, text in decontaminated
    )
    assert to_multiset(tables[-1].select("doc_id", "ids")) == encoded
    assert (
        to_multiset(corpus_pipeline.run(spark, folder).select("doc_id", "ids"))
        == encoded
    )


def test_stages_handle_edge_cases_and_preserve_extra_columns(spark, folder, sql, docs):
    items = sql("SELECT item_id, text FROM benchmark")
    rows = [
        *make_edge_case_rows(),
        *docs[:20],
        (800_000, f"{generate_text(1, 30)} {items[0][1]}"),
    ]
    features = quality.text_features(pa.array([text for _, text in rows]))
    scores = queries.train_holdout_quality_model(spark, folder).probability(features)
    removal_masks = brute_force.compute_removal_masks(rows)
    trimmed_rows = [
        (
            *row,
            brute_force.apply_removal_mask(row[1], removal_masks[row]).decode(
                errors="ignore"
            ),
        )
        for row in rows
    ]
    duplicates = [(900_005, "ONE"), (None, generate_text(908, 50))]
    duplicates += [
        docs[doc_id]
        for doc_id, _, component_id in brute_force.find_near_duplicate_groups(docs[:20])
        if component_id != doc_id
    ]
    expected = [
        [row for row, score in zip(rows, scores) if score >= quality.QUALITY_THRESHOLD],
        list(set(rows) - set(duplicates)),
        [
            (doc_id, text and trimmed_text)
            for doc_id, text, trimmed_text in trimmed_rows
            if trimmed_text or not text
        ],
        [
            row
            for row, (_, _, n_hit, _) in zip(
                rows, brute_force.compute_contamination(rows, items)
            )
            if not n_hit
        ],
    ]

    def make_df(doc_rows):
        return add_conflicting_columns(make_docs_df(spark, doc_rows)).withColumn(
            "n_chars", lit("not a count")
        )

    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected):
        result_df = stage(spark, make_df(rows), folder)
        assert (
            0 < len(expected_rows) < len(rows)
            and result_df.dtypes == make_df([]).dtypes
            and to_multiset(result_df) == to_multiset(make_df(expected_rows))
        )
    ids = (
        (doc_id, brute_force.tiktoken_encoding().encode_ordinary(text or ""))
        for doc_id, text in rows
    )
    assert to_multiset(
        corpus_pipeline.encode(spark, make_df(rows), folder).select("doc_id", "ids")
    ) == to_multiset(ids)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert (
        stage(spark, add_conflicting_columns(make_docs_df(spark, [])), folder).collect()
        == []
    ), name

"""Tests for running the pipeline as a resumable job that checkpoints each stage."""

import pytest

import corpus_pipeline
from heliotrip.errors import StoreError
from heliotrip.sources.snapshots import Snapshot
from tests.llm.corpora import to_multiset, make_docs_df


@pytest.fixture
def corpus(spark, tmp_path):
    make_docs_df(spark, [(n, f"text {n}") for n in range(6)]).write.parquet(
        str(tmp_path / "corpus" / "documents.parquet")
    )
    return str(tmp_path / "corpus")


def make_filter_stage(condition):
    return lambda spark, docs, folder: docs.where(condition)


def stopping(spark, docs, folder):
    raise InterruptedError


def test_interrupted_job_resumes_from_last_checkpoint(
    spark, corpus, tmp_path, monkeypatch, capsys
):
    output_path = str(tmp_path / "output")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", make_filter_stage("doc_id % 2 = 0")), ("positive", stopping)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, corpus, output_path)
    assert Snapshot(spark, output_path).tables() == ["even"]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", stopping), ("positive", make_filter_stage("doc_id > 0"))],
    )
    corpus_pipeline.main([corpus, output_path])
    assert to_multiset(Snapshot(spark, output_path).read("positive")) == to_multiset(
        [(2, "text 2"), (4, "text 4")]
    )
    assert [line.split()[:2] for line in capsys.readouterr().out.splitlines()] == [
        ["even", "3"],
        ["positive", "2"],
    ]


def test_rerun_is_idempotent_and_rejects_different_corpus(
    spark, corpus, tmp_path, monkeypatch
):
    output_path = str(tmp_path / "output")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("none", make_filter_stage("false")), ("all", make_filter_stage("true"))],
    )
    snapshot = corpus_pipeline.run_with_checkpoints(spark, corpus, output_path)
    assert snapshot.read("all").collect() == []
    assert (
        corpus_pipeline.run_with_checkpoints(
            spark, f"file:{corpus}/", output_path
        ).number
        == snapshot.number
    )
    with pytest.raises(StoreError, match="not made from"):
        corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path / "another"), output_path
        )

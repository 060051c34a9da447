"""Tests for BM25 search, checked against exhaustive scoring."""

import math
from collections import Counter

import numpy as np
import pytest
import regex

from heliotrip.llm.frames import read_table
from heliotrip.llm.search import Bm25Params, SearchIndex, open_shard
from heliotrip.llm.wand import Postings, Searcher, TopK
from tests.llm.corpora import (
    add_conflicting_columns,
    make_docs_df,
    make_edge_case_rows,
    generate_text,
)

ROWS = [
    *((n, generate_text(n, 5 + n % 90)) for n in range(1500)),
    *((2000 + n, generate_text(7, 12)) for n in range(15)),
    *make_edge_case_rows(),
]
QUERIES = [
    *ROWS[:1500:97],
    (7000, generate_text(7, 12)),
    (7001, "ÜNÏCODE—one"),
    (7002, "unheard"),
]
QUERIES += [
    (7003, ""),
    (7004, None),
    (None, generate_text(910, 50)),
    (7005, "w3"),
    (7005, "x5 w3"),
]


def terms(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def expected_top_hits(k, scoring):
    term_freqs = [Counter(terms(text)) for _, text in ROWS]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    mean_length = sum(tf.total() for tf in term_freqs) / len(ROWS)
    length_norms = [
        scoring.k1 * (1 - scoring.b + scoring.b * tf.total() / mean_length)
        for tf in term_freqs
    ]
    for query_id in dict(QUERIES):
        query_terms = {
            term for qid, text in QUERIES if qid == query_id for term in terms(text)
        }
        idf = {
            term: math.log1p(
                (len(ROWS) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in query_terms
        }
        scored = [
            (
                round(
                    sum(
                        idf[t] * tf[t] * (scoring.k1 + 1) / (tf[t] + length_norm)
                        for t in query_terms & tf.keys()
                    ),
                    6,
                ),
                doc_id,
            )
            for (doc_id, _), tf, length_norm in zip(ROWS, term_freqs, length_norms)
        ]
        ranked = sorted(
            (hit for hit in scored if hit[0]),
            key=lambda hit: (-hit[0], hit[1] is None, hit[1] or 0),
        )
        yield from (
            ((query_id, rank), (doc_id, score))
            for rank, (score, doc_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("partitions", "shard_bytes", "block_terms", "k", "scoring"),
    [
        (1, 1 << 24, 1 << 24, 10, Bm25Params()),
        (3, 30_000, 300, 3, Bm25Params(0.9, 0.4)),
    ],
)
def test_hits_match_brute_force_regardless_of_partitioning(
    spark, tmp_path, partitions, shard_bytes, block_terms, k, scoring
):
    SearchIndex.build(
        add_conflicting_columns(make_docs_df(spark, ROWS, partitions=partitions)),
        str(tmp_path),
        shard_bytes,
    )
    queries = add_conflicting_columns(
        make_docs_df(spark, QUERIES, ["query_id", "text"])
    )
    hits = (
        SearchIndex(spark, str(tmp_path))
        .search(queries, k, scoring, block_terms)
        .collect()
    )
    expected = dict(expected_top_hits(k, scoring))
    assert len(hits) == len(expected)
    assert {
        (hit.query_id, hit.rank): (hit.doc_id, pytest.approx(hit.score, abs=2e-6))
        for hit in hits
    } == expected


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_index_without_terms_returns_no_hits(spark, tmp_path, rows):
    index = SearchIndex.build(make_docs_df(spark, rows), str(tmp_path))
    assert index.n_docs == len(rows)
    assert (
        index.search(make_docs_df(spark, [(1, "word")], ["query_id", "text"])).collect()
        == []
    )


def test_pruning_scores_few_documents_and_returns_exact_top_k():
    rng = np.random.default_rng(0)
    tfs = rng.integers(1, 6, (60, 20_000)) * (
        rng.random((60, 20_000)) < 1 / np.arange(1, 61)[:, None]
    )
    length_norms = np.linspace(3, 0.5, 20_000)
    impacts = tfs / (tfs + length_norms)
    postings = Postings.of(
        20_000, (tfs > 0).sum(axis=1), tfs.nonzero()[1], tfs[tfs > 0]
    )
    searcher = Searcher(np.arange(20_000), length_norms, postings)
    for _ in range(20):
        term_ids = np.append(0, rng.choice(np.arange(1, 60), 8, replace=False))
        top_k = TopK(10)
        searcher.search(term_ids, np.log(term_ids + 1.1), top_k)
        assert (
            top_k.doc_ids.tolist()
            == np.argsort(-np.log(term_ids + 1.1) @ impacts[term_ids])[:10].tolist()
        )
    assert searcher.scored < 0.05 * 20 * 20_000


def test_full_document_queries_read_fewer_values_than_exhaustive_scoring(
    spark, data_root, tmp_path
):
    docs = read_table(spark, str(data_root / "sf0.1"), "documents")
    index = SearchIndex.build(docs, str(tmp_path))
    queries = [set(terms(row.text)) for row in docs.where("doc_id % 100 = 0").collect()]
    doc_freqs = {
        term.decode(): count
        for term, count in zip(*index.terms.toArrow().to_pydict().values())
    }
    top_k_per_query = [TopK(10) for _ in queries]
    values_read = 0
    shards = index.shards.toArrow()
    for shard in shards.to_batches(max_chunksize=1):
        vocabulary, searcher = open_shard(shard, Bm25Params(), index.mean_length)
        term_to_id = {term.decode(): i for i, term in enumerate(vocabulary.to_pylist())}
        for query, top_k in zip(queries, top_k_per_query):
            matched_terms = np.array(
                [
                    (term_to_id[term], doc_freqs[term])
                    for term in query
                    if term in term_to_id
                ],
                int,
            ).reshape(-1, 2)
            searcher.search(
                matched_terms[:, 0],
                np.log1p(
                    (index.n_docs - matched_terms[:, 1] + 0.5)
                    / (matched_terms[:, 1] + 0.5)
                ),
                top_k,
            )
        values_read += searcher.read
    assert values_read < 0.75 * sum(
        doc_freqs[term] for query in queries for term in query
    )


def test_search_does_not_collect_or_broadcast_queries(spark, tmp_path, monkeypatch):
    index = SearchIndex.build(make_docs_df(spark, ROWS[:50]), str(tmp_path))
    with monkeypatch.context() as patch:
        for target, method_name in (
            (index.shards, "collect"),
            (index.shards, "toArrow"),
            (spark.sparkContext, "broadcast"),
        ):
            patch.setattr(type(target), method_name, None)
        hits = index.search(make_docs_df(spark, ROWS[:50], ["query_id", "text"]), k=1)
    assert hits.count() == 50

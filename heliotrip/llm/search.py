"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes the documents it reads, so building the index shuffles no text. Document frequencies and the mean
document length are aggregated across all shards, so scores do not depend on the shard and merging per-shard hits gives
the exact global top-k. A search runs as one job: the weighted queries are written to the cluster's shared folder, and
each task keeps a few shards in memory while streaming the queries from there in blocks with PyArrow.

Terms are lower-cased runs of letters, marks and digits. Each distinct query term counts once, with the IDF weight
ln(1 + (N - df + 0.5) / (df + 0.5)). Texts and queries are never truncated, other columns are ignored, and an empty
index returns no hits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs, parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    inline,
    lit,
    log1p,
    make_valid_utf8,
    nullif,
    posexplode,
    sort_array,
    struct,
)

from heliotrip.errors import SettingsError
from heliotrip.llm import arrays
from heliotrip.llm.frames import select_document_columns
from heliotrip.llm.tasks import Batches, make_arrow_udf, map_batches, rebatch
from heliotrip.llm.wand import Postings, Searcher, TopK
from heliotrip.llm.words import ALPHANUMERIC, Words
from heliotrip.sources.files import Location
from heliotrip.sources.scratch import materialise, new_scratch_path

SHARD_BYTES = 16 << 20
# Maximum number of terms per query block. A block may exceed this by one query.
QUERY_BLOCK_TERMS = 1 << 19

# Each query's top-k score threshold is reused across the shards in a batch.
_SHARDS_PER_BATCH = 4
_QUERIES_PER_READ = 256
# Dtypes of the `Postings` arrays that are stored as raw bytes.
_PACKED_DTYPES = {"docs": "<i4", "tfs": "<i4", "block_docs": "<u8", "block_tfs": "<i4"}
_SHARD_SCHEMA = "doc_ids array<long>, lengths array<int>, terms array<binary>, list_sizes array<int>"
_SHARD_SCHEMA += "".join(f", {name} binary" for name in _PACKED_DTYPES)
_HITS_SCHEMA = "query_id long, hits array<struct<cost: double, doc_id: long>>"
# A shard is one large row, so Parquet must check the row group size after every row.
_SHARD_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}
_NULL_ID_SENTINEL = np.iinfo(np.int64).max
_MERGE_FAN_IN = 1024


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (`k1`) and document length normalisation (`b`)."""

    k1: float = 1.2
    b: float = 0.75

    def __post_init__(self) -> None:
        if self.k1 < 0 or not 0 <= self.b <= 1:
            raise SettingsError("BM25 needs k1 >= 0 and b from 0 to 1")


class SearchIndex:
    """An inverted index in a folder, with posting blocks in `shards` and global document frequencies in `terms`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        self.terms = spark.read.schema("term binary, df long").parquet(f"{path}/terms")
        lengths_df = self.shards.select(explode("lengths").alias("length"))
        self.n_docs, self.mean_length = lengths_df.agg(
            count("*"), F.sum("length") / count("*")
        ).first()

    @classmethod
    def build(
        cls, docs_df: DataFrame, path: str, shard_bytes: int = SHARD_BYTES
    ) -> SearchIndex:
        """Build an index at a new `path`. Duplicate rows are indexed separately; null text is treated as empty."""
        spark = docs_df.sparkSession
        cleaned_df = select_document_columns(docs_df).select(
            coalesce("doc_id", lit(_NULL_ID_SENTINEL)).alias("doc_id"),
            _valid_utf8_text(),
        )
        shards_df = map_batches(
            cleaned_df, partial(_build_shards, shard_bytes), _SHARD_SCHEMA
        )
        shards_df.write.options(**_SHARD_WRITE_OPTIONS).parquet(f"{path}/shards")
        saved_shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        terms_df = saved_shards_df.select(inline(arrays_zip("terms", "list_sizes")))
        terms_df.groupBy(col("terms").alias("term")).agg(
            F.sum("list_sizes").alias("df")
        ).write.parquet(f"{path}/terms")
        return cls(spark, path)

    def search(
        self,
        queries_df: DataFrame,
        k: int = 10,
        scoring: Bm25Params = Bm25Params(),
        block_terms: int = QUERY_BLOCK_TERMS,
    ) -> DataFrame:
        """Return the top `k` documents per query (`query_id`, `text`) as `query_id`, `rank`, `doc_id` and `score`.

        Ranks start at 1. Scores have six decimal places, and ties are broken by ascending id, nulls last. Only
        documents that share a term with the query match, so an empty or null query has no hits. Rows with the same
        `query_id`, including null, are merged into one query with the union of their terms.
        """
        if k < 1:
            raise SettingsError("a search must ask for at least one hit")
        queries_dir = Location(
            queries_df.sparkSession,
            new_scratch_path(queries_df.sparkSession, "queries"),
        )
        self._weighted_queries(queries_df, scoring).write.parquet(queries_dir.path)
        search_fn = partial(
            _search_shards,
            queries_dir.uri(),
            block_terms,
            k,
            scoring,
            self.mean_length or 1.0,
        )
        return _merge_hits(
            materialise(map_batches(self.shards, search_fn, _HITS_SCHEMA), "hits"), k
        )

    def _weighted_queries(
        self, queries_df: DataFrame, scoring: Bm25Params
    ) -> DataFrame:
        tokenize_udf = make_arrow_udf(
            lambda texts: arrays.pack_lists(*_tokenize(texts)), "array<binary>"
        )
        term = explode(array_distinct(tokenize_udf(_valid_utf8_text()))).alias("term")
        terms_df = queries_df.select(
            col("query_id").cast("long").alias("query_id"), term
        ).join(self.terms, "term")
        weight = log1p((self.n_docs - col("df") + 0.5) / (col("df") + 0.5)) * (
            scoring.k1 + 1
        )
        weighted_term = struct(
            col("term").cast("string").alias("term"), weight.alias("weight")
        )
        return terms_df.groupBy("query_id").agg(
            collect_set(weighted_term).alias("terms")
        )


def _valid_utf8_text() -> Column:
    return make_valid_utf8(col("text").cast("string")).alias("text")


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = Words.of(normalised, ALPHANUMERIC)
    return words.strings(), words.offsets


def _build_shards(shard_bytes: int, batches: Batches) -> Batches:
    for batch in rebatch(batches, "text", shard_bytes):
        # Sort by length: documents of similar length have similar impact scores, which keeps block-max bounds tight.
        batch = batch.take(np.argsort(-arrays.get_lengths(batch["text"])))
        tokens, offsets = zip(
            *(_tokenize(chunk["text"]) for chunk in rebatch([batch], "text"))
        )
        doc_lengths = np.concatenate(
            [np.diff(chunk_offsets) for chunk_offsets in offsets]
        ).astype(np.int32)
        terms = pc.dictionary_encode(pa.concat_arrays(tokens))
        del tokens

        term_doc_keys = terms.indices.to_numpy().astype(np.int64)
        term_doc_keys <<= 32
        term_doc_keys |= np.repeat(np.arange(len(batch), dtype=np.int32), doc_lengths)
        term_doc_keys.sort()
        run_offsets = arrays.run_offsets(arrays.mark_run_starts(term_doc_keys)).astype(
            np.int32
        )
        doc_indices, term_ids = (
            term_doc_keys[run_offsets[:-1]]
            .astype("<i8", copy=False)
            .view("<i4")
            .reshape(-1, 2)
            .T
        )
        postings = Postings.of(
            len(batch),
            np.bincount(term_ids).astype(np.int32),
            doc_indices,
            np.diff(run_offsets),
        )
        list_columns = {
            "doc_ids": batch["doc_id"],
            "lengths": doc_lengths,
            "terms": terms.dictionary,
            "list_sizes": postings.list_sizes,
        }
        yield pa.record_batch(
            {
                name: arrays.pack_lists(values, np.array([0, len(values)]))
                for name, values in list_columns.items()
            }
            | {
                name: [getattr(postings, name).astype(dtype).tobytes()]
                for name, dtype in _PACKED_DTYPES.items()
            }
        )


def open_shard(
    shard: pa.RecordBatch, scoring: Bm25Params, mean_length: float
) -> tuple[pa.Array, Searcher]:
    """Load one row of an index's `shards` as a vocabulary and a searcher that uses vocabulary indices as term ids."""
    doc_ids, lengths, list_sizes = (
        shard[name].flatten().to_numpy()
        for name in ("doc_ids", "lengths", "list_sizes")
    )
    posting_arrays = {
        name: np.frombuffer(shard[name][0].as_buffer(), dtype)
        for name, dtype in _PACKED_DTYPES.items()
    }
    length_norms = scoring.k1 * (1 - scoring.b + scoring.b * lengths / mean_length)
    return shard["terms"].flatten().cast(pa.binary()), Searcher(
        doc_ids, length_norms, Postings(list_sizes, **posting_arrays)
    )


def _search_shards(
    queries_uri: str,
    block_terms: int,
    k: int,
    scoring: Bm25Params,
    mean_length: float,
    batches: Batches,
) -> Batches:
    shard_rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
    while shards := [
        open_shard(row, scoring, mean_length)
        for row in islice(shard_rows, _SHARDS_PER_BATCH)
    ]:
        for queries in rebatch(_read_queries(queries_uri), "terms", block_terms):
            yield _search_top_k(queries, shards, k)
        shards.clear()


def _read_queries(uri: str) -> Batches:
    filesystem, folder = fs.FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))
    for file_info in filesystem.get_file_info(fs.FileSelector(folder)):
        if file_info.extension == "parquet":
            with parquet.ParquetFile(
                file_info.path, filesystem=filesystem, buffer_size=1 << 20
            ) as reader:
                yield from reader.iter_batches(_QUERIES_PER_READ, use_threads=False)


def _search_top_k(
    queries: pa.RecordBatch, shards: list[tuple[pa.Array, Searcher]], k: int
) -> pa.RecordBatch:
    """Return the top-k `hits` across the given shards for each query in a block, omitting queries with no hits."""
    weighted_terms = queries["terms"].flatten()
    offsets = arrays.lengths_to_offsets(arrays.get_lengths(queries["terms"]))
    query_terms = pc.dictionary_encode(weighted_terms.field("term").cast(pa.binary()))
    weights = weighted_terms.field("weight").to_numpy()
    collectors = [TopK(k) for _ in range(len(queries))]
    for vocabulary, searcher in shards:
        term_ids = (
            pc.index_in(query_terms.dictionary, vocabulary)
            .fill_null(-1)
            .take(query_terms.indices)
            .to_numpy()
        )
        for top_k, (start, end) in zip(collectors, pairwise(offsets.tolist())):
            matched_indices = start + np.flatnonzero(term_ids[start:end] >= 0)
            searcher.search(term_ids[matched_indices], weights[matched_indices], top_k)

    costs = np.concatenate([-top_k.scores for top_k in collectors])
    hit_counts = np.array([len(top_k.scores) for top_k in collectors])
    hits = arrays.make_struct_array(
        cost=costs, doc_id=np.concatenate([top_k.doc_ids for top_k in collectors])
    )
    columns = {
        "query_id": queries["query_id"],
        "hits": arrays.pack_lists(hits, arrays.lengths_to_offsets(hit_counts)),
    }
    return pa.record_batch(columns).filter(hit_counts > 0)


def _merge_hits(hits_df: DataFrame, k: int) -> DataFrame:
    """Merge per-task hit lists with a two-stage aggregation, so no single group collects a list from every task."""
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    merge_group = expr(f"spark_partition_id() div {_MERGE_FAN_IN}")
    merged_df = (
        hits_df.withColumn("branch", merge_group)
        .groupBy("query_id", "branch")
        .agg(top_hits)
        .groupBy("query_id")
        .agg(top_hits)
    )
    return merged_df.select("query_id", posexplode("hits")).select(
        "query_id",
        (col("pos") + 1).alias("rank"),
        nullif("col.doc_id", lit(_NULL_ID_SENTINEL)).alias("doc_id"),
        (-col("col.cost")).alias("score"),
    )

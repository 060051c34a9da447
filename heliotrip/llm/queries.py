"""Queries that run each corpus operator with its production settings on a folder of tables.

The folder contains `documents`, `labels`, `benchmark` and `pages` as `NAME.parquet`. Large outputs are reported as
checksums, so that two runs or two copies of a corpus can be compared row by row.
"""

from __future__ import annotations

import hashlib
import os
import zlib
from collections.abc import Callable
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, get, length, lit, sha2, size

from heliotrip.errors import SettingsError
from heliotrip.llm import (
    decontamination,
    jaccard,
    licences,
    quality,
    sharding,
    suffix_dedup,
    token_files,
)
from heliotrip.llm.additive_model import AdditiveModel
from heliotrip.llm.arrays import unpack_lists
from heliotrip.llm.bpe import BytePairCodec
from heliotrip.llm.frames import read_table
from heliotrip.llm.search import SearchIndex
from heliotrip.llm.tasks import make_arrow_udf
from heliotrip.llm.url_filter import ALLOW, BLOCK, UrlRule, evaluate_url_rules
from heliotrip.sources.scratch import new_scratch_path

N_SHARDS = 16
EOS_TOKEN_ID = 0
URL_RULES = (
    UrlRule.site(ALLOW, "org", "/"),
    UrlRule.site(BLOCK, "example.org", "/es/"),
    UrlRule.site(BLOCK, "example.org", "/en/1"),
    UrlRule.site(ALLOW, "com", "/fr/"),
    UrlRule.site(BLOCK, "com", "/de/"),
)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 BM25 matches, including self-matches, for each document whose id is divisible by 100."""
    docs_df = read_table(spark, folder, "documents")
    index = SearchIndex.build(docs_df, new_scratch_path(spark, "search-index"))
    return index.search(
        docs_df.where(col("doc_id") % 100 == 0).select(
            col("doc_id").alias("query_id"), "text"
        )
    )


def shard_placements(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to one of 16 shards balanced by byte size. `slot` is its position within the shard."""
    docs_df = read_table(spark, folder, "documents")
    slot_maps_path = new_scratch_path(spark, "slot-maps")
    sharding.plan_shards(docs_df, N_SHARDS).save(spark, slot_maps_path)
    return sharding.assign_shards(
        docs_df, sharding.SlotMap.load(spark, slot_maps_path)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, its predicted label and whether it is in the holdout set."""
    score = quality.quality_score(
        col("text"), train_holdout_quality_model(spark, folder)
    ).alias("score")
    scored_df = read_table(spark, folder, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 over five-word shingles."""
    return jaccard.near_duplicate_groups(read_table(spark, folder, "documents"))


def token_file_contents(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Write the corpus to token files and read back each document's offset, token count and checksum."""
    path = new_scratch_path(spark, "tokens")
    tokenizer_uri = _resolve_vocabulary_uri("byte_bpe_50k.json", vocabularies)
    token_files.write_token_files(
        read_table(spark, folder, "documents"), path, tokenizer_uri, EOS_TOKEN_ID
    )
    return token_files.read_token_files(spark, path).select(
        "doc_id",
        "start",
        _token_count(),
        _token_ids_checksum(zlib.crc32, "long").alias("ids_crc32"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in 100-byte substrings seen earlier in the corpus, and checksum the remainder."""
    return suffix_dedup.find_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, vocabularies: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    codec = load_bpe_codec(spark, vocabularies)
    return codec.encode(read_table(spark, folder, "documents")).select(
        "doc_id",
        _token_count(),
        _token_ids_checksum(
            lambda ids: hashlib.sha256(ids).hexdigest(), "string"
        ).alias("ids_sha256"),
        sha2(codec.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items they match."""
    benchmark = decontamination.Benchmark(read_table(spark, folder, "benchmark"))
    return decontamination.find_contamination(
        read_table(spark, folder, "documents"), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's host, path and verdict under `URL_RULES`. Pages that match no rule are allowed."""
    verdicts_df = read_table(spark, folder, "pages").select(
        "page_id", evaluate_url_rules(col("url"), URL_RULES).alias("judged")
    )
    return verdicts_df.select("page_id", "judged.*")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence families, the best-supported one (`unknown` if none) and its first occurrence."""
    docs_df = read_table(spark, folder, "documents")
    confirmed_findings = F.filter("findings", lambda finding: finding.confirmed)
    first_finding = get(
        F.filter(confirmed_findings, lambda finding: finding.family == col("licence")),
        0,
    )
    return licences.scan_licences(
        docs_df, licences.train_licence_model(docs_df)
    ).select(
        "doc_id",
        "licence",
        *(
            first_finding[name].alias(name)
            for name in ("paragraph", "probability", "template_share")
        ),
        array_join("licences", ",").alias("licences"),
        (size("findings") - size(confirmed_findings)).alias("n_unconfirmed"),
    )


def train_holdout_quality_model(spark: SparkSession, folder: str) -> AdditiveModel:
    """Train the quality model on a folder's labelled documents, excluding the 20% holdout set."""
    train_labels_df = read_table(spark, folder, "labels").where(~_is_held_out())
    return quality.train_quality_model(
        read_table(spark, folder, "documents"), train_labels_df
    )


def load_bpe_codec(
    spark: SparkSession, vocabularies: str | None = None
) -> BytePairCodec:
    """Load the 50,000-token BPE codec from the `vocabularies` folder, which defaults to `TOKENIZER_DIR`."""
    return BytePairCodec.from_file(
        spark, _resolve_vocabulary_uri("byte_bpe_50k.tiktoken", vocabularies)
    )


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query. The SQL assumes that ids are unique in each table."""
    return (resources.files("heliotrip.llm") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _resolve_vocabulary_uri(filename: str, folder: str | None) -> str:
    if folder:
        return f"{folder}/{filename}"
    if "TOKENIZER_DIR" not in os.environ:
        raise SettingsError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return f"file:{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def _is_held_out() -> Column:
    """Return whether a document is in the deterministic 20% holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def _token_count() -> Column:
    return size("ids").cast("long").alias("n_tokens")


def _token_ids_checksum(
    checksum_fn: Callable[[np.ndarray], object], return_type: str
) -> Column:
    """Compute a checksum of `ids` encoded as little-endian unsigned 32-bit integers."""

    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        ids, offsets = unpack_lists(id_lists)
        return pa.array(
            [
                checksum_fn(token_ids)
                for token_ids in np.split(ids.astype("<u4"), offsets[1:-1])
            ]
        )

    return make_arrow_udf(compute_checksums, return_type)("ids")

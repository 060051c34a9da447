"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate and encode.

Each stage takes a Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve their input columns, regardless of column names. Every stage processes texts in full, without truncation,
and returns an empty DataFrame for empty input.

    spark-submit --py-files heliotrip.zip corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from heliotrip.errors import StoreError
from heliotrip.llm import decontamination, jaccard, quality, queries, suffix_dedup
from heliotrip.llm.frames import read_table
from heliotrip.session import eager_shuffle_cleanup, start_session
from heliotrip.sources.files import Location
from heliotrip.sources.scratch import materialise, workspace
from heliotrip.sources.snapshots import Snapshot, commit


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the corpus's labelled documents.

    Null text is scored as empty text, and documents scoring exactly the threshold are kept. Ids are ignored, so
    duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(
        docs, queries.train_holdout_quality_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, ties are broken by the text's hash, and only one of several identical rows is kept. Null and
    empty texts are never treated as duplicates.
    """
    return jaccard.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring, and update `n_chars` if it is an integer column.

    Occurrences are ordered by id, then by position in the text. Duplicate rows are trimmed identically, null and
    empty texts are kept, and documents whose text is removed entirely are dropped.
    """
    deduplicated_df = suffix_dedup.remove_repeats(docs)
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return deduplicated_df
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return deduplicated_df.withColumn("n_chars", coalesce(n_chars, "n_chars"))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any item in the corpus's benchmark.

    Null and empty texts are kept. Ids are ignored, so duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, decontamination.Benchmark(read_table(spark, sf_dir, "benchmark"))
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, byte-level BPE `ids` and `n_tokens` for every row, even duplicates. Null text yields no ids."""
    return (
        queries.load_bpe_codec(spark)
        .encode(docs)
        .withColumn("n_tokens", size("ids").cast("long"))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` to the corpus's documents, materialising each result as Parquet to avoid recomputation."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with workspace(spark, "pipeline") as save:
        for name, stage in cleaning_stages:
            docs = save(stage(spark, docs, sf_dir), name)
        return materialise(last_stage(spark, docs, sf_dir), last_name)


def run_with_checkpoints(spark: SparkSession, corpus: str, output: str) -> Snapshot:
    """Like `run`, but checkpoint each stage's result under `output` as a table named after the stage.

    An interrupted job resumes after its last completed stage, and rerunning a completed job is a no-op. The corpus
    must not change between runs. Raises `StoreError` if `output` was created from a different corpus directory.
    """
    corpus_uri = urlsplit(Location(spark, corpus).uri()).geturl()
    snapshot = Snapshot(spark, output)
    if snapshot.number and snapshot.notes.get("corpus") != corpus_uri:
        raise StoreError(f"{output} holds tables that were not made from {corpus_uri}")
    docs = read_table(spark, corpus, "documents")
    for name, stage in STAGES:
        if name not in snapshot:
            with commit(spark, output) as txn, eager_shuffle_cleanup(spark):
                txn.notes["corpus"] = corpus_uri
                txn.write(name, stage(spark, docs, corpus))
            snapshot = Snapshot(spark, output)
        docs = snapshot.read(name)
    return snapshot


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print the document count and location of each stage's table."""
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and encode a corpus."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="the folder for the stages' tables; name it again to resume a stopped job",
    )
    args = parser.parse_args(argv)
    snapshot = run_with_checkpoints(start_session(), args.corpus, args.output)
    for name, _ in STAGES:
        print(name, snapshot.read(name).count(), *snapshot.folders(name), sep="\t")


if __name__ == "__main__":
    main()

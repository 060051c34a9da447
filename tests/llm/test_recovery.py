"""Tests that operators that shuffle return the same rows when a worker and its shuffle files are lost mid-stage."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import DataFrame, SparkSession

from heliotrip.llm import (
    chat_format,
    chat_layouts,
    jaccard,
    merkle,
    sharding,
    spelling,
    suffix_dedup,
    token_files,
)
from heliotrip.llm.bpe import BytePairCodec, ChunkingConfig
from heliotrip.llm.search import SearchIndex
from heliotrip.sources.scratch import materialise, new_scratch_path
from tests.llm.corpora import (
    to_multiset,
    make_near_duplicate,
    make_docs_df,
    generate_text,
    get_vocabulary_path,
)
from tests.rows import session_options


@contextmanager
def losing_shuffle_files(
    spark: SparkSession, tasks_per_core: int
) -> Iterator[set[int]]:
    """Simulate worker loss once per job, as soon as a stage is partly complete. Yield the IDs of retried stages."""
    tracker = spark.sparkContext.statusTracker()
    jvm_context = spark._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()
    stop_event = Event()
    affected_job_ids = set()
    retried_stage_ids = set()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.005):
            for job in filter(
                None, map(tracker.getJobInfo, tracker.getActiveJobsIds())
            ):
                stage = tracker.getStageInfo(max(job.stageIds))
                if stage and stage.currentAttemptId:
                    retried_stage_ids.add(stage.stageId)
                elif (
                    stage
                    and 0 < stage.numCompletedTasks < stage.numTasks
                    and job.jobId not in affected_job_ids
                ):
                    affected_job_ids.add(job.jobId)
                    jvm_context.dagScheduler().workerRemoved(
                        "worker", host, "lost on purpose"
                    )

    shuffle_partitions = str(tasks_per_core * spark.sparkContext.defaultParallelism)
    options = {
        "spark.sql.shuffle.partitions": shuffle_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_options(options), ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
        future.result()


def search(docs: DataFrame) -> DataFrame:
    index = SearchIndex.build(docs, new_scratch_path(docs.sparkSession, "index"))
    return index.search(docs.withColumnRenamed("doc_id", "query_id"))


def shard(docs: DataFrame) -> DataFrame:
    return sharding.assign_shards(docs, sharding.plan_shards(docs, 4))


def store_tokens(docs: DataFrame) -> DataFrame:
    path = new_scratch_path(docs.sparkSession, "tokens")
    token_files.write_token_files(
        docs, path, get_vocabulary_path("byte_bpe_50k.json"), end_id=0
    )
    return token_files.read_token_files(docs.sparkSession, path)


def encode_in_chunks(docs: DataFrame) -> DataFrame:
    codec = BytePairCodec.from_file(
        docs.sparkSession, get_vocabulary_path("byte_bpe_50k.tiktoken")
    )
    return codec.encode(docs, ChunkingConfig(stride=100, overlap=20))


def prove(docs: DataFrame) -> DataFrame:
    docs_with_source = docs.selectExpr("*", "doc_id % 2 AS source")
    shape = merkle.TreeShape(("doc_id", "text"), fan_in=8)
    return merkle.Manifest.write(
        docs_with_source, new_scratch_path(docs.sparkSession, "manifest"), shape
    ).proofs


def format_chats(docs: DataFrame) -> DataFrame:
    records = docs.selectExpr(
        "doc_id div 3 AS conv_id", "text AS prompt", "text AS completion"
    )
    return chat_format.format_chats(chat_layouts.normalise_turns(records))


def group_spellings(docs: DataFrame) -> DataFrame:
    rules = spelling.SpellingRules("a-z0-9", min_length=2)
    return spelling.group_variants(
        spelling.extract_word_occurrences(docs, rules), rules
    )


OPERATORS = [
    search,
    shard,
    jaccard.near_duplicate_groups,
    store_tokens,
    suffix_dedup.remove_repeats,
    encode_in_chunks,
]


@pytest.mark.parametrize("operator", [*OPERATORS, prove, format_chats, group_spellings])
def test_results_are_unchanged_after_shuffle_file_loss(spark, operator):
    texts = [
        make_near_duplicate(generate_text(n, 80), 10 * n + edits, edits)
        for n in range(30)
        for edits in (0, 0, 1, 5)
    ]
    docs = materialise(
        make_docs_df(spark, [*enumerate(texts), (0, texts[0]), (None, None)]), "docs"
    )
    expected = to_multiset(operator(docs))
    # Only tasks that start after the loss hit a fetch failure, so fast stages need many tasks.
    for tasks_per_core in (3, 30, 100):
        with losing_shuffle_files(spark, tasks_per_core) as retried_stage_ids:
            assert to_multiset(operator(docs)) == expected
        if retried_stage_ids:
            return
    pytest.fail("every stage ended before its files were lost")

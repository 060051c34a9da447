"""Write a corpus to token files ordered by document id, and read them back.

    <path>/tokens/*.tokens   token files (see `token_format`), each holding a range of documents
    <path>/manifest/         a Parquet table of the files in order, with each file's starting token offset

Each task attempt writes uniquely named files. The manifest is written last and lists only files from attempts that
Spark committed, so a lost executor may leave an orphaned file but cannot corrupt the corpus. The path must be on
a file system accessible to both Spark and PyArrow from every executor: a shared mount, S3, GCS or HDFS.
"""

from __future__ import annotations

import re
import uuid
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    spark_partition_id,
    xxhash64,
)

from heliotrip.errors import SettingsError, StoreError
from heliotrip.llm.arrays import pack_lists, unpack_lists
from heliotrip.llm.frames import select_document_columns, with_exclusive_prefix_sum
from heliotrip.llm.piece_cache import LOOKUP_BYTES
from heliotrip.llm.tasks import Batches, map_batches, rebatch
from heliotrip.llm.text_encoder import TextEncoder
from heliotrip.llm.token_format import TokenFileReader, TokenFileWriter
from heliotrip.sources.files import Location
from heliotrip.sources.scratch import workspace

TOKENS_PER_FILE = 1 << 28

_DOCS_PER_FILE = 1 << 20
_TOKENS_PER_READ = 1 << 19
_TASKS_PER_PREFIX_SUM = 1024
_MANIFEST_SCHEMA = "task long, file string, n_docs long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Encode every row with a `tokenizers` JSON file, append `end_id` to each, and write them under a new `path`.

    Null or empty text produces only `end_id`. Null ids sort last, rows with the same id are ordered by text hash,
    and duplicate rows are preserved. Files roll over soon after reaching `tokens_per_file` tokens, but documents
    are never split across files. Other columns are ignored, and an empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    root = Location(spark, path)
    if (root / "manifest").exists():
        raise StoreError(f"{path} already holds token files")
    if not 0 <= end_id < 1 << 31:
        raise SettingsError("the end id must be a non-negative 32-bit integer")
    encoder = TextEncoder(Location(spark, tokenizer_file).read_text())
    id_bytes = 2 if max(encoder.n_ids, end_id + 1) <= 1 << 16 else 4
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    write_partition = partial(
        _write_files,
        (root / "tokens").uri(),
        broadcast_encoder,
        end_id,
        id_bytes,
        tokens_per_file,
    )

    # The tie-breakers let rows with the same id, even exact duplicates, spread across several partitions.
    sort_keys = [asc_nulls_last("doc_id"), "tie", "origin"]
    df = select_document_columns(docs).withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    with workspace(spark, "token-files") as save:
        files = save(map_batches(df, write_partition, _MANIFEST_SCHEMA), "files")
        task_group = expr(f"task div {_TASKS_PER_PREFIX_SUM}")
        with_exclusive_prefix_sum(
            files, "start", col("n_tokens"), task_group, ["file"]
        ).write.parquet((root / "manifest").path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (its token offset in the corpus) and its token `ids`."""
    root = Location(spark, path)
    files = (
        spark.read.schema(f"{_MANIFEST_SCHEMA}, start long")
        .parquet((root / "manifest").path)
        .select("file", "start")
    )
    read_partition = partial(_read_files, (root / "tokens").uri())
    return map_batches(
        files.repartition(max(files.count(), 1)),
        read_partition,
        "doc_id long, start long, ids array<int>",
    )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_files(
    uri: str,
    encoder: Broadcast,
    end_id: int,
    id_bytes: int,
    tokens_per_file: int,
    batches: Batches,
) -> Batches:
    fs, directory = _resolve_filesystem(uri)
    fs.create_dir(directory)
    partition_id = TaskContext.get().partitionId()
    slices = rebatch(batches, "text", min(LOOKUP_BYTES, tokens_per_file))
    for file_index, first_batch in enumerate(slices):
        name = f"{partition_id:08d}-{file_index:06d}-{uuid.uuid4().hex[:12]}.tokens"
        with fs.open_output_stream(f"{directory}/{name}") as stream:
            writer = TokenFileWriter(stream, id_bytes)
            for batch in chain([first_batch], slices):
                ids, offsets = unpack_lists(encoder.value.encode(batch["text"]))
                writer.add(
                    batch["doc_id"],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
                if (
                    writer.n_tokens >= tokens_per_file
                    or writer.n_docs >= _DOCS_PER_FILE
                ):
                    break
            writer.finish()
        entry = {
            "task": partition_id,
            "file": name,
            "n_docs": writer.n_docs,
            "n_tokens": writer.n_tokens,
        }
        yield pa.RecordBatch.from_pylist([entry])


def _read_files(uri: str, batches: Batches) -> Batches:
    fs, directory = _resolve_filesystem(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_file(f"{directory}/{entry['file']}") as source:
            reader, start = TokenFileReader(source), 0
            while start < len(reader):
                end = reader.first_from(
                    reader.offsets(start, start)[0] + _TOKENS_PER_READ
                )
                offsets = reader.offsets(start, end)
                ids = pack_lists(
                    reader.ids(offsets[0], offsets[-1]).astype(np.int32),
                    offsets - offsets[0],
                )
                corpus_offsets = entry["start"] + offsets[:-1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids(start, end),
                        "start": corpus_offsets,
                        "ids": ids,
                    }
                )
                start = end

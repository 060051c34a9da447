"""Distributed assignment of sequential row indices and text file line numbers."""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from heliotrip.sources.scratch import Materialise, materialise

_SPLIT_KEY = ["file_name", "split_start"]
# `monotonically_increasing_id` stores the partition ID in the upper bits and the row number within it in the lower.
_ROW_BITS = 33


def add_row_index(
    df: DataFrame,
    index_column: str,
    order_by: Sequence[str],
    materialise_fn: Materialise = materialise,
) -> DataFrame:
    """Add a contiguous, zero-based row index sorted by `order_by`. `df` is read twice.

    Each range partition is numbered independently, and only the partition sizes are collected to the driver.
    """
    sorted_df = materialise_fn(
        df.orderBy(*order_by).withColumn(index_column, monotonically_increasing_id()),
        "positions",
    )
    partition_id = shiftright(index_column, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
            initial=0,
        )
    )
    partition_offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[
        partition_id
    ]
    return sorted_df.withColumn(
        index_column, partition_offset + col(index_column) % 2**_ROW_BITS
    )


def with_origin(scan: DataFrame) -> DataFrame:
    """Add the file metadata columns that `add_line_numbers` requires to a scan. The results can be unioned."""
    metadata_columns = {
        "file_name": col("_metadata.file_path"),
        "split_start": col("_metadata.file_block_start"),
    }
    return scan.withColumns(metadata_columns)


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Add `file_id` (in `file_name` order) and `line_no` to the output of `with_origin`. Both start at 1.

    Spark reads a large file as multiple splits. Rows are counted within each split, and only one row per
    split goes through a window, partitioned by file, to compute the split's line offset.
    """
    # The IDs depend on how splits are packed into tasks, so materialise them before they are used twice.
    with_ids_df = materialise(
        df.withColumn("row_id", monotonically_increasing_id()), "numbered-rows"
    )
    last_line = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    files_df = (
        with_ids_df.groupBy(*_SPLIT_KEY)
        .agg(F.max("row_id").alias("last_id"), count("*").alias("lines"))
        .withColumn("shift", last_line - col("last_id"))
        .groupBy("file_name")
        .agg(collect_list(struct("split_start", "shift")).alias("splits"))
    )
    splits_df = add_row_index(files_df, "earlier", ["file_name"]).select(
        "file_name", "earlier", inline("splits")
    )
    position_columns = (
        expr("earlier + 1 AS file_id"),
        "file_name",
        expr("row_id + shift AS line_no"),
    )
    return with_ids_df.join(splits_df, _SPLIT_KEY).select(
        *position_columns, *df.drop(*_SPLIT_KEY).columns
    )

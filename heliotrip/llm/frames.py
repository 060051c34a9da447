"""DataFrame helpers shared by the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    lit,
    pmod,
    transform,
    translate,
    xxhash64,
)

_HASH_RANGE = 1 << 52


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet` from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def select_document_columns(docs: DataFrame) -> DataFrame:
    """Select and cast `doc_id` and `text`, dropping other columns that could collide with intermediate ones."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal column from nested lists and dicts, sending the value to the JVM in a single call."""
    return from_json(lit(json.dumps(value)), data_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda x: func(x))[0]


def bounded_sample(df: DataFrame, max_rows: int, hash_cols: Sequence[str]) -> DataFrame:
    """Sample up to `max_rows` rows by lowest hash of `hash_cols`, so the result is independent of partitioning."""
    row_hash = pmod(xxhash64(*hash_cols), lit(_HASH_RANGE))
    # Pre-filter so that the final merge does not receive `max_rows` rows from every partition.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.where(row_hash < int(fraction * _HASH_RANGE))
        .orderBy(row_hash)
        .limit(max_rows)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    partition_key: Column,
    order_cols: Sequence[str],
) -> DataFrame:
    """Add a column with the sum of `value` over all preceding rows, ordered by `partition_key` and then `order_cols`.

    Partitions are summed in parallel, and only one row per partition is shuffled to a single task. `df` is read twice.
    """

    def exclusive_sum(summand: Column, window: Window) -> Column:
        return (
            F.sum(summand).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - summand
        )

    keyed = df.withColumn("_part", partition_key)
    totals = keyed.groupBy("_part").agg(F.sum(value).alias("_total"))
    offsets = totals.select(
        "_part", exclusive_sum(col("_total"), Window.orderBy("_part")).alias("_base")
    )
    local_sum = exclusive_sum(value, Window.partitionBy("_part").orderBy(*order_cols))
    return keyed.join(offsets, "_part").select(
        *df.columns, (col("_base") + local_sum).alias(output_col)
    )

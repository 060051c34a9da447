"""Joins and aggregations that keep partitions balanced under key skew."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    isnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from heliotrip.session import computed_once, dealt_by, needs_multiple_tasks
from heliotrip.sources.schemas import ORDER_COLUMN
from heliotrip.sources.scratch import materialise

# Session config: the per-key row count above which a shuffle join salts that key.
ROWS_PER_SALT_CONF = "spark.heliotrip.join.rowsPerSlice"
_DEFAULT_ROWS_PER_SALT = 2_000_000

# Maximum number of hot keys broadcast with their own salt count. If reached, other keys use the smallest listed count.
LISTED_KEYS = 10_000

# The column that holds each row's salt.
SALT_COLUMN = "_slice"

# Small relative to a task's row count, but large enough that, up to billions of rows, only a hot key
# pushes a bucket over the threshold.
_HASH_FILTER_BUCKETS = 4096


class SaltPlan(NamedTuple):
    """The salt count for each of the hottest keys, and the default count for all other keys."""

    listed: DataFrame | None
    others: int


class HotKeys:
    """Determines how many salts each key needs in a shuffle join, so that no salted key overloads a task.

    Keys are counted lazily and the result is reused across joins. `rows` only needs at least as many rows per key
    as the join input, so a raw scan can be used in place of an expensive plan.

    When many keys are spread across all partitions, partial aggregation barely reduces the shuffle. `sift` avoids
    that cost with an extra pass: it counts rows per hash bucket first, then counts only the keys in oversized buckets.
    """

    def __init__(
        self, rows: DataFrame, key: Sequence[str], *, sift: bool = False
    ) -> None:
        self._rows = rows
        self._key = key
        self._sift = sift

    @computed_once
    def slicing(self) -> SaltPlan:
        """The salt counts for all keys, including null keys."""
        rows_per_salt = int(
            self._rows.sparkSession.conf.get(
                ROWS_PER_SALT_CONF, str(_DEFAULT_ROWS_PER_SALT)
            )
        )
        rows = self._in_buckets_over(rows_per_salt) if self._sift else self._rows
        hot_keys = (
            rows.groupBy(*self._key)
            .count()
            .where(col("count") > rows_per_salt)
            .orderBy(desc("count"))
        )
        columns = (
            struct(*self._key).alias("_hot_key"),
            ceil(col("count") / rows_per_salt).alias(SALT_COLUMN),
        )
        salt_counts = materialise(
            hot_keys.limit(LISTED_KEYS).select(*columns), "hot-keys"
        )
        num_keys, min_salts = salt_counts.agg(count("*"), F.min(SALT_COLUMN)).first()
        return SaltPlan(
            salt_counts if num_keys else None,
            min_salts if num_keys == LISTED_KEYS else 1,
        )

    def _in_buckets_over(self, size: int) -> DataFrame:
        hashed = self._rows.withColumn(
            "_bucket", pmod(xxhash64(*self._key), lit(_HASH_FILTER_BUCKETS))
        )
        hot_buckets = hashed.groupBy("_bucket").count().where(col("count") > size)
        return hashed.join(broadcast(hot_buckets), "_bucket", "left_semi")


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: str = ORDER_COLUMN
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the highest `order`. Rows with a null key column are dropped.

    Uses an aggregate rather than a window, so duplicates are combined map-side before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in (*key, order)]
    return (
        rows.where(" AND ".join(f"`{name}` IS NOT NULL" for name in key))
        .groupBy(*key)
        .agg(
            *(max_by(name, order).alias(name) for name in value_cols),
            F.max(order).alias(order),
        )
    )


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum that is independent of row order and sensitive to which columns are null."""
    hashes = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
    return concat_ws(" ", count("*").cast("string"), F.sum(hashes).cast("string"))


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
    keep_slices: bool = False,
) -> DataFrame:
    """Join `rows` to a `lookup` that has few rows per key. Supports inner, left, semi and anti joins.

    A lookup within the session's broadcast threshold is broadcast. Otherwise a shuffle join is used, and
    hot keys are salted by hashing `spread_by`, a column of `rows` that varies within a key.
    Without `hot`, detecting those keys takes an extra pass over `rows`. With `keep_slices`, a shuffle join retains
    `SALT_COLUMN`, so downstream operations by key and salt can reuse its partitioning. To allow that reuse, meter
    data that needs multiple tasks is then shuffled regardless of the lookup's size.
    """
    key = [on] if isinstance(on, str) else list(on)
    can_broadcast = fits_broadcast(lookup)
    if can_broadcast and not (keep_slices and needs_multiple_tasks(rows)):
        return rows.join(broadcast(lookup), key, how)
    if not keep_slices:
        return salted_join(rows, lookup, key, how, spread_by=spread_by, hot=hot)
    strategy = "shuffle_hash" if can_broadcast else "merge"
    return _salted_join_keep_salt(
        rows, lookup, key, how, spread_by=spread_by, hot=hot, strategy=strategy
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: list[str],
    how: str,
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join with hot keys salted, as in `join_lookup`. Also suits a lookup far larger than its file size suggests."""
    return _salted_join_keep_salt(
        rows, lookup, key, how, spread_by=spread_by, hot=hot
    ).drop(SALT_COLUMN)


def _salted_join_keep_salt(
    rows: DataFrame,
    lookup: DataFrame,
    key: list[str],
    how: str,
    *,
    spread_by: str,
    hot: HotKeys | None,
    strategy: str | None = None,
) -> DataFrame:
    def with_join_hint(df: DataFrame) -> DataFrame:
        return df.hint(strategy) if strategy else df

    salt_counts, default_salt_count = (hot or HotKeys(rows, key)).slicing
    if salt_counts is None:
        return rows.join(with_join_hint(lookup), key, how).withColumn(
            SALT_COLUMN, lit(0)
        )

    def with_salt_count(df: DataFrame) -> DataFrame:
        joined = df.join(
            broadcast(salt_counts), struct(*key) == col("_hot_key"), "left"
        )
        return joined.drop("_hot_key").fillna({SALT_COLUMN: default_salt_count})

    # With a non-nullable salt, inner joins infer no IS NOT NULL filter, so all join types can reuse this shuffle.
    salted = with_salt_count(rows).withColumn(
        SALT_COLUMN, coalesce(pmod(xxhash64(spread_by), SALT_COLUMN), lit(0))
    )
    replicated = with_salt_count(lookup).withColumn(
        SALT_COLUMN, explode(sequence(lit(0), col(SALT_COLUMN) - 1))
    )
    return salted.join(with_join_hint(replicated), [*key, SALT_COLUMN], how)


def join_in_bounded_tasks(readings: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Inner join on a key without heavy skew. If a shuffle is needed, repartition to bound each task's sort size."""
    return (readings if fits_broadcast(lookup) else dealt_by(readings, on)).join(
        lookup, on
    )


def split_by_candidate_keys(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those that may match `keys` and those that definitely do not, without a shuffle.

    If `keys` is too large to broadcast, every row is treated as a possible match.
    """
    if not fits_broadcast(keys):
        return rows, rows.limit(0)
    return rows.join(broadcast(keys), on, "left_semi"), rows.join(
        broadcast(keys), on, "left_anti"
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the planner's size for a table is within `spark.sql.autoBroadcastJoinThreshold`."""
    size = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= table.sparkSession._jconf.autoBroadcastJoinThreshold()

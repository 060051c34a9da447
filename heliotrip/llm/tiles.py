"""Self-join a table on a skewed key.

Adaptive query execution splits a skewed join by input size, but here the cost depends on output size: a key with a
million small rows produces a trillion comparisons. The rows of a hot key are therefore hashed into bands, and each
pair of bands forms a tile with its own join key. Each pair of rows is compared in exactly one tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from heliotrip.operators.keyed import join_lookup
from heliotrip.sources.scratch import Materialise

BAND_ROWS = 256


def tiled_self_join(
    df: DataFrame, key: str, right_filter: Column, spread_by: str, save: Materialise
) -> DataFrame:
    """Equi-join `df` (aliased `x`) on `key` with its rows that satisfy `right_filter` (aliased `y`).

    Spark pushes filters on the result down into the join. `spread_by` names a column that varies within a
    key. `df` is read three times.
    """
    hot_keys_df = df.groupBy(key).count().where(col("count") > BAND_ROWS)
    hot_keys_df = save(
        hot_keys_df.select(key, ceil(col("count") / BAND_ROWS).alias("_bands")),
        "crowded-keys",
    )
    banded_df = join_lookup(df, hot_keys_df, key, "left", spread_by=spread_by).fillna(
        {"_bands": 1}
    )
    n_bands = col("_bands")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    band_index = pmod(xxhash64(spread_by), n_bands)

    def replicate_to_tiles(
        side_df: DataFrame, first_tile: Column, step: Column
    ) -> DataFrame:
        tiles = explode(sequence(first_tile, first_tile + step * (n_bands - 1), step))
        # An explicit partition count stops AQE from coalescing small tiles back into one task.
        return (
            side_df.withColumn("_tile", tiles)
            .drop("_bands")
            .repartition(n_partitions, key, "_tile")
        )

    left_df = replicate_to_tiles(banded_df, band_index * n_bands, lit(1))
    right_df = replicate_to_tiles(banded_df.where(right_filter), band_index, n_bands)
    return left_df.alias("x").join(
        right_df.hint("merge").alias("y"),
        expr(f"x.{key} = y.{key} AND x._tile = y._tile"),
    )

"""Find duplicate hashed keys in a corpus and where they occur.

There is roughly one key per word, and most keys are unique. Shuffling one row per key would move several times the
size of the corpus, so keys are packed into arrays, with one row per text batch and hash bucket. A key that repeats
within a batch is already known to be a duplicate: one occurrence carries the batch's count to the key's bucket, and
the rest are salted to spread them evenly. This prevents skew even if a hot key occurs in a third of all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from heliotrip.llm.arrays import (
    splitmix64,
    pack_lists,
    row_sums,
    mark_run_starts,
    run_offsets,
)
from heliotrip.llm.tasks import Batches, map_batches, rebatch

KEYS_PER_BUCKET = 1 << 20
# Each shuffle fans out to at most 2 ** FAN_OUT_BITS buckets to keep rows densely packed. Two shuffles scale to 100 TB.
FAN_OUT_BITS = 12

_BUCKET_SCHEMA = "bucket int, keys array<long>, owners array<long>, counts array<int>"

KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def find_duplicate_keys(
    texts: DataFrame, keys_of: KeyExtractor, expected_keys: int
) -> DataFrame:
    """Return the occurrences (`key`, `owner`) of every key that occurs more than once.

    `texts` must have the columns `owner` (long) and `text`. `keys_of` returns the 64-bit hashes of an array of texts
    and their offsets. Exactly one row per key holds the occurrence count in `total`; it is null in the other rows.
    `expected_keys` is only used to size the buckets.
    """
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = math.ceil(
        math.log2(max(expected_keys / KEYS_PER_BUCKET, 2 * num_partitions))
    )
    initial_bits, *rebucket_bits = [*range(FAN_OUT_BITS, bits, FAN_OUT_BITS), bits]

    packed = map_batches(
        texts.select("owner", "text"),
        partial(_bucket_keys, keys_of, initial_bits),
        _BUCKET_SCHEMA,
    )
    # Buckets are evenly sized, so assigning them round-robin balances tasks better than hash partitioning.
    for level_bits in rebucket_bits:
        shuffled = packed.repartitionById(
            num_partitions, "bucket"
        ).sortWithinPartitions("bucket")
        packed = map_batches(
            shuffled, partial(_rebucket_keys, level_bits), _BUCKET_SCHEMA
        )
    buckets = packed.repartitionById(num_partitions, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        _find_duplicates_in_bucket, "key long, owner long, total long"
    )


def _bucket_keys(keys_of: KeyExtractor, bits: int, batches: Batches) -> Batches:
    for batch in rebatch(batches, "text"):
        keys, offsets = keys_of(batch["text"])
        order = np.argsort(keys, kind="stable")
        keys = keys[order].view(np.int64)
        owners = np.repeat(batch["owner"].to_numpy(), np.diff(offsets))[order]
        key_offsets = run_offsets(mark_run_starts(keys))
        counts = np.zeros(len(keys), np.int32)
        counts[key_offsets[:-1]] = np.diff(key_offsets)
        distinct_mask = mark_run_starts(keys, owners)
        yield _pack_buckets(
            bits, keys[distinct_mask], owners[distinct_mask], counts[distinct_mask]
        )


def _rebucket_keys(bits: int, batches: Batches) -> Batches:
    for batch in rebatch(batches, "keys", KEYS_PER_BUCKET):
        yield _pack_buckets(bits, *_unpack_buckets(batch))


def _find_duplicates_in_bucket(bucket: pa.Table) -> pa.Table:
    keys, owners, counts = _unpack_buckets(bucket)
    order = np.argsort(keys)
    keys, owners, is_run_start = (
        keys[order],
        owners[order],
        mark_run_starts(keys[order]),
    )
    key_offsets = run_offsets(is_run_start)
    totals = np.repeat(row_sums(counts[order], key_offsets), np.diff(key_offsets))
    # A total of 0 marks salted occurrences, whose key is counted in another bucket.
    is_duplicate = totals != 1
    total = pa.array(
        totals[is_duplicate], mask=(~is_run_start | (totals == 0))[is_duplicate]
    )
    return pa.table(
        {"key": keys[is_duplicate], "owner": owners[is_duplicate], "total": total}
    )


def _pack_buckets(
    bits: int, keys: np.ndarray, owners: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    buckets = (
        splitmix64(np.where(counts > 0, keys, keys + owners)) >> (64 - bits)
    ).view(np.int64)
    # Sort by owner within each bucket, since runs of the same owner compress well.
    order = np.argsort(buckets << 32 | owners & 0xFFFFFFFF)
    offsets = run_offsets(mark_run_starts(buckets[order]))
    list_columns = [
        pack_lists(column[order], offsets) for column in (keys, owners, counts)
    ]
    return pa.record_batch(
        [buckets[order[offsets[:-1]]].astype(np.int32), *list_columns],
        ["bucket", "keys", "owners", "counts"],
    )


def _unpack_buckets(packed: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [
        pc.list_flatten(packed[name]).to_numpy()
        for name in ("keys", "owners", "counts")
    ]

"""Near-duplicate detection by exact Jaccard similarity of word shingles, using the PPJoin+ filters.

1. Identical texts are deduplicated into one node, so a group of exact duplicates costs no more than one document.
2. Shingle frequencies are counted across all nodes, and each set is sorted in one global order, rarest first.
   Singleton shingles sort first and cannot match anything, so only their count is kept.
3. Two similar sets must share a shingle in their short prefixes. Nodes are joined on those shingles, subject to the
   length and positional filters. The join is tiled for shingles that occur in many prefixes, and a bitmap filter
   inside the join prunes most pairs that only share boilerplate (Sandes, Teodoro and Melo, 2017).
4. Only the remaining candidate pairs are joined to their sets. Each is verified once: by the suffix filter, and then
   by counting the overlap.

Shingles are compared by hash. A false match requires a 56-bit hash collision within one candidate pair.

A duplicate group, a common shingle or a hub can be a hot key. Each is aggregated map-side and materialised before it
is joined back, because adaptive query execution splits a skewed join only if both sides come directly from a shuffle.

Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", WWW 2008.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    expr,
    first,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sha2,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from heliotrip.errors import SettingsError
from heliotrip.llm import arrays
from heliotrip.llm.census import find_duplicate_keys
from heliotrip.llm.components import connected_components, relabel
from heliotrip.llm.frames import select_document_columns
from heliotrip.llm.overlaps import HASH_BITS, TokenSets, count_filtered_overlaps
from heliotrip.llm.tasks import Batches, make_arrow_udf, map_batches
from heliotrip.llm.tiles import tiled_self_join
from heliotrip.llm.words import NON_SPACE, Words, build_shingle_sets
from heliotrip.sources.scratch import Materialise, materialise, workspace

_BITMAP_COLUMNS = [f"bits{i}" for i in range(8)]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings. Two texts match if their shingle sets have a Jaccard similarity of at least `percent` / 100.

    Texts are split into words on ASCII whitespace, with ASCII letters lowercased. A text with fewer than
    `shingle_words` words forms one shingle. A text that is null or has no words has an empty set and matches nothing.
    """

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise SettingsError(
                "a shingle needs at least one word, and the similarity must be 1 to 100 percent"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle hashes and the offsets of each text's set."""
        words = Words.of(texts, NON_SPACE)
        return build_shingle_sets(words.hashes(), words.offsets, self.shingle_words)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) per input row.

    Rows are matched on text only, so duplicate rows get the same result and rows that only share an id are separate
    documents. Null ids are matched but never label a group; a group with only null ids has a null `component_id`.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    component_id = when(col("size") > 0, col("leader.doc_id")).otherwise(col("doc_id"))
    members = _get_doc_digests(docs).join(
        _find_duplicate_groups(docs, similarity), "digest", "left"
    )
    return members.select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Apart from that, all documents without words are kept.
    """
    key = struct(
        col("doc_id").cast("long").alias("doc_id"), _text_digest().alias("digest")
    ).alias("key")
    is_duplicate = (col("digest") != col("leader.digest")) | ~col("doc_id").eqNullSafe(
        col("leader.doc_id")
    )
    members = _get_doc_digests(docs).join(
        _find_duplicate_groups(docs, similarity).where("size > 0"), "digest"
    )
    duplicate_keys = members.where(is_duplicate).select(
        struct("doc_id", "digest").alias("key")
    )
    distinct_rows = docs.select(key, struct("*").alias("row")).dropDuplicates(["key"])
    return distinct_rows.join(duplicate_keys, "key", "left_anti").select("row.*")


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from documents to texts.

    A text is identified by its smallest document id. The pairs are (`left_id`, `right_id`, `jaccard`) and the mapping
    is (`doc_id`, `text_id`). The pair count is quadratic in the size of a near-duplicate group;
    `near_duplicate_groups` avoids this growth.
    """
    with workspace(docs.sparkSession, "jaccard") as save:
        nodes, sets = _build_shingle_sets(docs, similarity, save)
        prefixes = _explode_prefixes(sets, similarity).withColumn(
            "component", col("node")
        )
        edges = _verify(
            _find_cross_component_candidates(prefixes, sets, similarity, save),
            sets,
            similarity,
        ).where("linked")
        for side in "ab":
            edges = edges.join(
                nodes.select(
                    col("node").alias(side), col("doc_id").alias(f"{side}_id")
                ),
                side,
            )
        ids = array_sort(array("a_id", "b_id"))
        edges = materialise(
            edges.select(ids[0].alias("left_id"), ids[1].alias("right_id"), "jaccard"),
            "links",
        )
        text_ids = materialise(
            nodes.select("digest", col("doc_id").alias("text_id")), "text-ids"
        )
    return edges, _get_doc_digests(docs).join(text_ids, "digest").select(
        "doc_id", "text_id"
    )


def _text_digest() -> Column:
    return unhex(
        substring(sha2(coalesce(col("text").cast("string"), lit("")), 256), 1, 32)
    )


def _get_doc_digests(docs: DataFrame) -> DataFrame:
    return select_document_columns(docs).select(
        "doc_id", _text_digest().alias("digest")
    )


def _find_duplicate_groups(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the shingle set `size` and group representative (`leader`) for each text `digest`.

    A group only needs enough edges to be connected. The first pass compares each node with one hub per prefix shingle,
    which connects a large near-duplicate group in linear time. The second pass verifies the remaining candidates,
    skipping pairs that the first pass already connected.
    """
    with workspace(docs.sparkSession, "jaccard") as save:
        nodes, sets = _build_shingle_sets(docs, similarity, save)
        prefixes = _explode_prefixes(sets, similarity).withColumn(
            "component", col("node")
        )
        hub_pairs = save(
            _verify(_find_hub_candidates(prefixes, similarity, save), sets, similarity),
            "hub-pairs",
        )
        labels = connected_components(hub_pairs.where("linked"), save)
        nodes = relabel(nodes.withColumn("component", col("node")), "component", labels)

        candidates = _find_cross_component_candidates(
            relabel(prefixes, "component", labels), sets, similarity, save
        )
        cross_edges = _verify(
            candidates.join(hub_pairs, ["a", "b"], "left_anti"), sets, similarity
        ).where("linked")
        cross_edges = save(
            relabel(relabel(cross_edges, "a", labels), "b", labels), "bridges"
        )
        if not cross_edges.isEmpty():
            nodes = relabel(nodes, "component", connected_components(cross_edges, save))

        representative = F.min(
            struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest")
        )
        leaders = save(
            nodes.groupBy("component").agg(representative.alias("leader")), "leaders"
        )
        return materialise(
            nodes.join(leaders, "component").select("digest", "size", "leader"),
            "near-duplicates",
        )


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, save: Materialise
) -> tuple[DataFrame, DataFrame]:
    """Return one node per distinct text, and the shared shingles (rarest first) of nodes that share enough to match."""
    count_shingles = make_arrow_udf(
        lambda texts: pa.array(np.diff(similarity.shingles(texts)[1])), "long"
    )
    with workspace(docs.sparkSession, "shingles") as save_temp:
        by_digest = select_document_columns(docs).groupBy(
            _text_digest().alias("digest")
        )
        texts = by_digest.agg(
            F.min("doc_id").alias("doc_id"), first("text").alias("text")
        )
        texts = texts.withColumn("size", count_shingles("text")).withColumn(
            "node", monotonically_increasing_id()
        )
        texts = save_temp(texts, "texts")
        nodes = save(texts.drop("text"), "nodes")

        n_shingles = nodes.agg(F.sum("size")).first()[0] or 0
        shared = find_duplicate_keys(
            texts.withColumnRenamed("node", "owner"), similarity.shingles, n_shingles
        )
        shared = save_temp(shared.withColumnRenamed("owner", "node"), "shared")
        eligible_nodes = shared.groupBy("node").count().join(nodes, "node")
        eligible_nodes = eligible_nodes.where(
            100 * col("count") >= similarity.percent * col("size")
        )

        # Tokens sort by log-scale frequency bucket (three per doubling), then by the truncated shingle hash.
        token = shiftleft(floor(3 * log2("total")), HASH_BITS) + shiftrightunsigned(
            "key", 64 - HASH_BITS
        )
        tokens = shared.where(col("total").isNotNull()).select(
            "key", token.alias("token")
        )
        postings = (
            shared.select("node", "key")
            .join(eligible_nodes.select("node", "size"), "node")
            .join(tokens, "key")
        )
        sets = postings.groupBy("node", "size").agg(
            sort_array(collect_list("token")).alias("tokens")
        )
        return nodes, save(sets, "sets")


def _explode_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per prefix token. `reach` is the largest matchable set size if this is the first common token."""
    percent = similarity.percent
    prefix_length = expr(f"size(tokens) - (size * {percent} + 99) div 100 + 1").cast(
        "int"
    )
    prefix = posexplode(F.slice("tokens", 1, prefix_length)).alias("at", "token")
    entries = sets.select("node", "size", size("tokens").alias("shared"), prefix)
    max_match_size = expr(f"bigint(shared - at) * {100 + percent} div {percent} - size")
    return entries.select("token", "node", "size", max_match_size.alias("reach"))


def _passes_length_and_position_filters(similarity: SimilarityConfig) -> Column:
    """Build the length and positional filter predicate for two prefix rows aliased `x` and `y`."""
    length_filter = 100 * least("x.size", "y.size") >= similarity.percent * greatest(
        "x.size", "y.size"
    )
    return length_filter & expr("x.size <= y.reach AND y.size <= x.reach")


def _distinct_pairs(df: DataFrame, one: str, other: str) -> DataFrame:
    return (
        df.select(least(one, other).alias("a"), greatest(one, other).alias("b"))
        .where("a != b")
        .distinct()
    )


def _find_hub_candidates(
    prefixes: DataFrame, similarity: SimilarityConfig, save: Materialise
) -> DataFrame:
    """Pair each node with the hub of each of its prefix tokens: the node in which that token appears earliest."""
    hub = F.max(
        struct((col("reach") / col("size")).alias("slack"), "node", "size", "reach")
    )
    hubs = save(
        prefixes.groupBy("token").agg(hub.alias("hub")).select("token", "hub.*"), "hubs"
    )
    pairs = (
        prefixes.alias("x")
        .join(hubs.alias("y"), "token")
        .where(_passes_length_and_position_filters(similarity))
    )
    return _distinct_pairs(pairs, "x.node", "y.node")


def _find_cross_component_candidates(
    prefixes: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    save: Materialise,
) -> DataFrame:
    """Return all candidate pairs whose nodes are in different components.

    Nodes with the same token, component, size and reach are joined as one cohort, so a token shared by a large
    component produces few rows. Only cohort pairs that pass the filters are expanded into node pairs. The smaller set
    only needs its shorter indexing prefix.
    """
    spans_components = (F.min("component") != F.max("component")) & bool_or(
        col("reach") >= col("size")
    )
    join_keys = save(
        prefixes.groupBy("token")
        .agg(spans_components.alias("contested"))
        .where("contested"),
        "contested",
    )
    entries = save(prefixes.join(join_keys, "token", "left_semi"), "prefixes")
    entries = save(entries.join(_bitmaps(sets), "node"), "prefixes")

    cohort_cols = ["token", "component", "size", "reach"]
    bitmap_aggs = (
        expr(f"bit_{op}({name}) AS {name}_{op}")
        for name in _BITMAP_COLUMNS
        for op in ("and", "or")
    )
    cohorts = entries.groupBy(*cohort_cols).agg(
        F.min("node").alias("node"), F.min("lone").alias("lone"), *bitmap_aggs
    )
    joined = tiled_self_join(
        save(cohorts, "cohorts"), "token", expr("reach >= size"), "node", save
    )
    is_ordered_pair = expr(
        "x.component != y.component AND (y.size, y.component) < (x.size, x.component)"
    )
    pairs = joined.where(
        is_ordered_pair
        & _passes_length_and_position_filters(similarity)
        & _passes_bitmap_filter(similarity, "_and", "_or")
    )

    pairs = pairs.select(
        *(
            struct(*(f"{side}.{c}" for c in cohort_cols)).alias(f"{side}_cohort")
            for side in "xy"
        )
    )
    for side in "xy":
        members = entries.select(
            struct(*cohort_cols).alias(f"{side}_cohort"), struct("*").alias(side)
        )
        pairs = pairs.join(members, f"{side}_cohort")
    return _distinct_pairs(
        pairs.where(_passes_bitmap_filter(similarity)), "x.node", "y.node"
    )


def _bitmaps(sets: DataFrame) -> DataFrame:
    """Return each node's XOR bitmap, where every shared token flips a bit, and its singleton shingle count (`lone`)."""

    def build_xor_bitmaps(token_lists: pa.Array) -> pa.Array:
        tokens, offsets = arrays.unpack_lists(token_lists)
        words = np.zeros((len(_BITMAP_COLUMNS), len(token_lists)), np.int64)
        np.bitwise_xor.at(
            words,
            (
                (tokens >> 6) % len(_BITMAP_COLUMNS),
                arrays.offsets_to_row_indices(offsets),
            ),
            1 << (tokens & 63),
        )
        return arrays.make_struct_array(**dict(zip(_BITMAP_COLUMNS, words)))

    bitmap = make_arrow_udf(
        build_xor_bitmaps, ", ".join(f"{name} long" for name in _BITMAP_COLUMNS)
    )("tokens").alias("bitmap")
    return sets.select("node", expr("size - size(tokens) AS lone"), bitmap).select(
        "node", "lone", "bitmap.*"
    )


def _passes_bitmap_filter(
    similarity: SimilarityConfig, and_suffix: str = "", or_suffix: str = ""
) -> Column:
    """Check whether `x` and `y` can still match. Each differing bit implies a token in their symmetric difference.

    For cohorts, a bit differs if it is set in every node of one cohort and in no node of the other.
    """
    diff_counts = (
        f"bit_count(x.{c}{and_suffix} & ~y.{c}{or_suffix} | y.{c}{and_suffix} & ~x.{c}{or_suffix})"
        for c in _BITMAP_COLUMNS
    )
    min_distance = expr(f"x.lone + y.lone + {' + '.join(diff_counts)}")
    return min_distance * (100 + similarity.percent) <= expr("x.size + y.size") * (
        100 - similarity.percent
    )


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return whether each pair (`a`, `b`) meets the threshold (`linked`) and, if so, its `jaccard` similarity."""
    for side in "ab":
        pairs = pairs.join(sets.toDF(side, f"{side}_size", f"{side}_tokens"), side)
    verify_fn = partial(_verify_batches, similarity.percent)
    return map_batches(
        pairs, verify_fn, "a long, b long, linked boolean, jaccard double"
    )


def _verify_batches(percent: int, batches: Batches) -> Batches:
    for batch in batches:
        total_sizes = batch["a_size"].to_numpy() + batch["b_size"].to_numpy()
        min_overlap = -(-total_sizes * percent // (100 + percent))
        overlaps = count_filtered_overlaps(
            TokenSets.of(batch["a_tokens"]),
            TokenSets.of(batch["b_tokens"]),
            min_overlap,
        )
        is_match = overlaps >= min_overlap
        jaccard = pa.array(overlaps / (total_sizes - overlaps), mask=~is_match)
        yield pa.record_batch(
            {"a": batch["a"], "b": batch["b"], "linked": is_match, "jaccard": jaccard}
        )

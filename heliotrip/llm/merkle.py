"""Merkle manifest for a corpus: a root hash that commits to every row, and an inclusion proof for each row.

A leaf is the SHA-256 of a row's fields, each serialised as `-` if null, or otherwise as its UTF-8 length, `:` and its
text. Each source's leaves are sorted by id. Every `fan_in` consecutive hex digests are hashed into a parent until one
node remains: the source's subroot. The subroots, sorted by source, are combined into the root in the same way.

Proofs are built by pointer jumping (Wyllie, 1979). Each node starts with a parent pointer and its sibling digests. A
self-join advances each pointer to its ancestor's target and appends that ancestor's siblings, doubling the distance,
so five joins cover a 32-level tree. Ancestors are replicated to each block of leaves below them, and the block is part
of the join key, so neither a large source nor the root becomes a hot key.

Null sources and ids sort first. Ties on source and id are broken by leaf hash, and duplicate rows are separate leaves.
Empty and null text hash differently, text is never truncated, and columns not listed in the shape are not hashed. An
empty table has no proofs, and its root is the hash of the empty string.
"""

from __future__ import annotations

import hashlib
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    transform,
)

from heliotrip.errors import SettingsError, StoreError
from heliotrip.operators.keyed import HotKeys, salted_join, join_lookup
from heliotrip.sources.numbering import add_row_index
from heliotrip.sources.scratch import Materialise, materialise, workspace
from heliotrip.sources.snapshots import Snapshot, commit

BLOCK_LEAVES = 1 << 14

# A node is identified by its level and the position of its first leaf. Only leaves have a `doc_id`.
_NODE_COLUMNS = ("first", "last", "level", "digest", "doc_id", "subroot")
_PROOF_SCHEMA = "array<struct<before: binary, after: binary>>"


@dataclass(frozen=True)
class TreeShape:
    """The columns hashed into each leaf, and the number of children per parent."""

    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    fan_in: int = 3

    def __post_init__(self) -> None:
        if self.fan_in < 2 or not self.columns:
            raise SettingsError(
                "a tree needs a column to commit to, and at least two nodes to a parent"
            )

    def leaf(self) -> Column:
        """Return a row's leaf hash. Length prefixes keep field boundaries unambiguous."""
        values = (col(f"`{name}`").cast("string") for name in self.columns)
        fields = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(concat(*(coalesce(field, lit("-")) for field in fields)), 256)

    def height(self, n_nodes: int) -> int:
        """Return the number of levels needed to reduce `n_nodes` to a single root."""
        return 0 if n_nodes <= 1 else 1 + self.height(-(-n_nodes // self.fan_in))


class Manifest:
    """A manifest stored in a directory, with its `root` hash and tree `shape`.

    `sources` lists each `source` with its `n_docs` and `subroot`. `proofs` holds each row's `position`, `doc_id`,
    `leaf`, `subroot` and `proof`: the raw sibling digests `before` and `after` each node on the path from leaf to root.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        snapshot = Snapshot(spark, path)
        if "root" not in snapshot.notes:
            raise StoreError(f"{path} holds no finished manifest")
        self.root: str = snapshot.notes["root"]
        self.shape = TreeShape(
            tuple(snapshot.notes["columns"]), snapshot.notes["fan_in"]
        )
        self.sources = snapshot.read("sources")
        self.proofs = snapshot.read("proofs")

    @classmethod
    def write(
        cls, docs: DataFrame, path: str, shape: TreeShape = TreeShape()
    ) -> Manifest:
        """Write a manifest for `docs`, reading the text once. Any manifest at `path` is replaced only on completion."""
        spark = docs.sparkSession
        with workspace(spark, "merkle") as save, commit(spark, path) as draft:
            leaves, sources = _build_leaves_and_sources(docs, shape, save)
            n_sources, max_docs = sources.agg(count("*"), F.max("width")).first()
            source_levels = shape.height(max_docs or 0)
            depth = source_levels + shape.height(n_sources)

            source_pointers, subroots = _build_levels(
                leaves, range(1, source_levels + 1), shape.fan_in, save
            )
            subroots = add_row_index(
                subroots.select(*_NODE_COLUMNS), "index", ["first"], save
            )
            upper_columns = {
                "tree": lit(0),
                "width": lit(n_sources),
                "subroot": col("digest"),
            }
            upper_pointers, root_df = _build_levels(
                subroots.withColumns(upper_columns),
                range(source_levels + 1, depth + 1),
                shape.fan_in,
                save,
            )
            root = next(
                (node.digest for node in root_df.collect()),
                hashlib.sha256().hexdigest(),
            )

            root_pointer = root_df.select(
                *_NODE_COLUMNS,
                _name().alias("ancestor"),
                array().cast(_PROOF_SCHEMA).alias("proof"),
            )
            pointers = reduce(
                DataFrame.unionByName, [*source_pointers, *upper_pointers, root_pointer]
            )
            proofs = _jump_to_root(pointers, source_levels, depth, save).select(
                col("first").alias("position"),
                "doc_id",
                col("digest").alias("leaf"),
                coalesce("subroot", lit(root)).alias("subroot"),
                "proof",
            )
            source_summary = sources.join(subroots, "first").selectExpr(
                "source", "width AS n_docs", "digest AS subroot"
            )
            draft.write_all({"proofs": proofs, "sources": source_summary})
            draft.notes.update(asdict(shape), root=root)
        return cls(spark, path)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return each input row's entry in `proofs`, its recomputed `folded_root`, and whether that matches the root.

        The leaf hash is recomputed and combined with the entry's siblings. If several entries share the row's id, the
        first with a matching leaf is used, falling back to the first. Unmatched rows get nulls and are not `verified`.
        """
        row_hashes = docs.select(
            _doc_id(),
            self.shape.leaf().alias("found"),
            monotonically_increasing_id().alias("row"),
        )
        joined = row_hashes = materialise(row_hashes, "claims")
        for key, column in (("found", "leaf"), ("doc_id", "doc_id")):
            first_positions = self.proofs.groupBy(col(column).alias(key)).agg(
                F.min("position").alias(f"by_{key}")
            )
            joined = join_lookup(
                joined,
                first_positions,
                key,
                "left",
                spread_by="row",
                hot=HotKeys(row_hashes, [key]),
            )
        joined = materialise(
            joined.withColumn("position", coalesce("by_found", "by_doc_id")), "claims"
        )

        # Force a sort-merge join: repeated upper siblings compress well, so proofs only look small enough to broadcast.
        entries = self.proofs.drop("doc_id").hint("merge")
        result = salted_join(joined, entries, ["position"], "left", spread_by="row")
        result = result.select(
            *self.proofs.columns,
            compute_root_from_proof(col("found"), col("proof")).alias("folded_root"),
        )
        return result.withColumn("verified", col("folded_root").eqNullSafe(self.root))

    def changed_sources(self, newer: Manifest) -> DataFrame:
        """Return each `source` that differs between manifests, with its `old` and `new` subroot. Reads no proofs."""
        key = struct("source").alias("key")
        old = self.sources.select(key, col("subroot").alias("old"))
        new = newer.sources.select(key, col("subroot").alias("new"))
        return (
            old.join(new, "key", "full")
            .where("old IS DISTINCT FROM new")
            .select("key.source", "old", "new")
        )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root hash from a leaf and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(
            concat(_to_hex(step.before), node, _to_hex(step.after)), 256
        ),
    )


def proof_to_hex(proof: Column) -> Column:
    """Concatenate a proof's digests into one hex string, level by level and from left to right."""
    return array_join(
        transform(proof, lambda step: _to_hex(concat(step.before, step.after))), ""
    )


def _to_hex(digests: Column) -> Column:
    return lower(F.hex(digests))


def _doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _name() -> Column:
    return struct("level", "first")


def _first_leaf_block() -> Column:
    return expr(f"first div {BLOCK_LEAVES}").alias("block")


def _explode_blocks() -> Column:
    return explode(
        expr(f"sequence(first div {BLOCK_LEAVES}, last div {BLOCK_LEAVES})")
    ).alias("block")


def _build_leaves_and_sources(
    docs: DataFrame, shape: TreeShape, save: Materialise
) -> tuple[DataFrame, DataFrame]:
    """Return the leaves, each with its `tree`, `index` and tree `width`, and each source's range of leaf positions."""
    rows = docs.select(
        col("source").cast("string").alias("source"),
        _doc_id(),
        shape.leaf().alias("digest"),
    )
    rows = add_row_index(save(rows, "leaves"), "first", rows.columns, save)
    range_aggs = (
        F.min("first").alias("first"),
        F.max("first").alias("last"),
        count("*").alias("width"),
    )
    sources = save(rows.groupBy("source").agg(*range_aggs), "sources")

    key = struct("source").alias("key")
    trees = sources.select(key, _explode_blocks(), col("first").alias("tree"), "width")
    leaves = rows.select("*", key, _first_leaf_block()).join(trees, ["key", "block"])
    leaves = leaves.selectExpr(
        "*",
        "first - tree AS index",
        "first AS last",
        "0 AS level",
        "string(NULL) AS subroot",
    )
    return leaves.select("tree", "index", "width", *_NODE_COLUMNS), sources


def _build_levels(
    nodes: DataFrame, levels: range, fan_in: int, save: Materialise
) -> tuple[list[DataFrame], DataFrame]:
    """Build the given levels for all trees at once. Return the parent pointers for each level and the tree roots."""
    pointers = []
    roots = [nodes.where("width = 1").select(*_NODE_COLUMNS)]
    for level in levels:
        parent_keys = (
            expr(f"index div {fan_in} AS index"),
            expr(f"(width + {fan_in - 1}) div {fan_in} AS width"),
        )
        children = sort_array(collect_list(struct(*_NODE_COLUMNS))).alias("run")
        nodes = save(
            nodes.where("width > 1").groupBy("tree", *parent_keys).agg(children), "runs"
        ).selectExpr(
            "*",
            "run[0].first AS first",
            "element_at(run, -1).last AS last",
            f"{level} AS level",
            "sha2(array_join(run.digest, ''), 256) AS digest",
            "bigint(NULL) AS doc_id",
            "string(NULL) AS subroot",
        )
        pointers.append(_build_parent_pointers(nodes))
        roots.append(nodes.where("width = 1").select(*_NODE_COLUMNS))
    return pointers, reduce(DataFrame.unionByName, roots)


def _build_parent_pointers(parents: DataFrame) -> DataFrame:
    children = parents.select(
        _name().alias("ancestor"), "run.digest", posexplode("run").alias("at", "child")
    )
    before = expr("unhex(array_join(slice(digest, 1, at), '')) AS before")
    after = expr("unhex(array_join(slice(digest, at + 2, size(digest)), '')) AS after")
    return children.select(
        "child.*", "ancestor", array(struct(before, after)).alias("proof")
    )


def _jump_to_root(
    pointers: DataFrame, source_levels: int, depth: int, save: Materialise
) -> DataFrame:
    """Return the leaves after pointer jumping across `depth` levels. Pointers that reach the root stay there."""
    distance = 1
    while distance < depth:
        if distance > 1:
            pointers = save(pointers, "pointers")
        distance *= 2
        next_hop = struct("ancestor", "subroot", "proof").alias("onward")
        ancestors = pointers.where("level > 0").select(
            _name().alias("ancestor"), _explode_blocks(), next_hop
        )
        # Within a source, jumps from the leaves only reach levels that are multiples of the distance.
        active = pointers.where(
            f"level % {distance} = 0 OR level > {source_levels}"
        ).select("*", _first_leaf_block())
        updates = {
            "ancestor": coalesce("onward.ancestor", "ancestor"),
            "subroot": coalesce("subroot", "onward.subroot"),
            "proof": coalesce(concat("proof", "onward.proof"), "proof"),
        }
        joined = active.join(ancestors.hint("merge"), ["ancestor", "block"], "left")
        pointers = joined.withColumns(updates).drop("block", "onward")
    return pointers.where("level = 0")

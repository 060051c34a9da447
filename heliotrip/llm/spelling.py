"""Group rare spelling variants under more frequent words at edit distance 1.

Occurrences are aggregated map-side, so all later stages operate on the vocabulary. Candidate pairs come from an
equi-join on the PartEnum signatures of each word's letters, and are then verified by edit distance.

Signatures ignore letter order, so anagrams collide. A single edit leaves either the first or the second half of a word
unchanged, so each signature is emitted once per half, which splits those groups without missing any pair. Join keys
that are still skewed are split into tiles.

Null and empty texts yield no words, texts and words are never truncated, and duplicate rows are each counted. Ids and
other columns are ignored, and an empty table returns no rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    left,
    lit,
    regexp_extract_all,
    right,
    shiftright,
    struct,
    when,
    xxhash64,
)

from heliotrip.errors import SettingsError
from heliotrip.llm.frames import ascii_lower, select_document_columns
from heliotrip.llm.part_enum import PartEnum
from heliotrip.llm.tasks import make_arrow_udf
from heliotrip.llm.tiles import tiled_self_join
from heliotrip.operators.keyed import join_lookup
from heliotrip.sources.scratch import Materialise, materialise, workspace


@dataclass(frozen=True)
class SpellingRules:
    """Settings for extracting words and choosing their canonical forms.

    `letters` is the body of a regex character class. Words need at least `min_length` code points and `min_count`
    occurrences. A canonical form must be at least `dominance` times as frequent as its variant.
    """

    letters: str = "A-Za-zÀ-ÿ"
    min_length: int = 5
    min_count: int = 3
    dominance: float = 2

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.dominance <= 1:
            raise SettingsError(
                "a word needs a letter, and its form must be commoner than the word itself"
            )


def extract_word_occurrences(
    docs_df: DataFrame, rules: SpellingRules = SpellingRules()
) -> DataFrame:
    """Return a row (`doc_id`, `word`) per maximal run of at least `min_length` letters, with A to Z lower-cased."""
    words = regexp_extract_all(
        ascii_lower(col("text")), lit(f"[{rules.letters}]{{{rules.min_length},}}"), 0
    )
    return select_document_columns(docs_df).select(
        "doc_id", explode(words).alias("word")
    )


def group_variants(
    occurrences_df: DataFrame,
    rules: SpellingRules = SpellingRules(),
    scheme: PartEnum = PartEnum(),
) -> DataFrame:
    """Group spelling variants, returning `word`, `form`, `root`, `n`, `n_near` and `form_n` per distinct `word`.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point; `n_near` counts a
    word's neighbours. `form` is the most frequent neighbour, with ties broken in code-point order, or null if it does
    not meet the `dominance` ratio. Following `form` transitively leads to `root`, which identifies the group. Null
    words are dropped.
    """
    with workspace(occurrences_df.sparkSession, "spelling") as checkpoint:
        counts_df = occurrences_df.groupBy(
            col("word").cast("string").alias("word")
        ).agg(count("*").alias("n"))
        # Depending on the count prevents predicate pushdown, so the filter runs once per word, not per occurrence.
        is_valid_word = (
            when(col("n") >= rules.min_count, F.length("word")).otherwise(0)
            >= rules.min_length
        )
        signatures = make_arrow_udf(scheme.signatures, "array<long>")("word")
        words_df = checkpoint(
            counts_df.where(is_valid_word).withColumn("signatures", signatures), "words"
        )

        forms_df = words_df.select("word", "n").join(
            _aggregate_neighbours(_find_near_pairs(words_df, checkpoint)),
            "word",
            "left",
        )
        is_dominant = -col("best.rarity") >= rules.dominance * col("n")
        forms_df = forms_df.select(
            "word",
            when(is_dominant, col("best.word")).alias("form"),
            when(is_dominant, col("best.word")).otherwise(col("word")).alias("root"),
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(is_dominant, -col("best.rarity")).alias("form_n"),
        )
        return materialise(
            _resolve_roots(checkpoint(forms_df, "forms"), checkpoint),
            "spelling-variants",
        )


def _find_near_pairs(words_df: DataFrame, checkpoint: Materialise) -> DataFrame:
    """Return each pair of words at edit distance 1 once, as structs `a` and `b` with fields `word` and `n`."""

    def hash_halves(as_longer: bool) -> list[Column]:
        """Build blocking keys from a word's prefix and suffix, one of which is unchanged by any single edit.

        The shorter word of the pair determines the prefix and suffix lengths.
        """
        length = F.length("word") - int(as_longer)
        midpoint = shiftright(length, 1)
        halves = (left("word", midpoint), right("word", length - midpoint))
        hashes = (
            xxhash64(lit(side), length, half).alias("half")
            for side, half in enumerate(halves)
        )
        return [
            struct(half_hash, lit(as_longer).alias("longer")) for half_hash in hashes
        ]

    keys_df = words_df.select(
        "*", inline(array(*hash_halves(False), *hash_halves(True)))
    )
    keys_df = keys_df.select(
        "word", "n", "longer", "half", explode("signatures").alias("signature")
    )
    keys_df = keys_df.select(
        "word", "n", "longer", xxhash64("signature", "half").alias("signature")
    )
    candidates_df = tiled_self_join(
        keys_df, "signature", ~col("longer"), "word", checkpoint
    )
    pairs_df = candidates_df.where(
        "(x.longer OR x.word < y.word) AND levenshtein(x.word, y.word, 1) = 1"
    )
    pairs_df = (
        pairs_df.select("x.word", "x.n", "y.word", "y.n")
        .toDF("a", "a_n", "b", "b_n")
        .distinct()
    )
    return pairs_df.selectExpr(
        "struct(a AS word, a_n AS n) AS a", "struct(b AS word, b_n AS n) AS b"
    )


def _aggregate_neighbours(pairs_df: DataFrame) -> DataFrame:
    """Return the neighbour count and the most frequent neighbour (`best`) for each `word` that has any."""
    symmetric_df = pairs_df.selectExpr(
        "inline(array(struct(a AS own, b AS other), struct(b AS own, a AS other)))"
    )
    most_frequent = F.min(
        struct((-col("other.n")).alias("rarity"), "other.word")
    ).alias("best")
    return symmetric_df.groupBy("own.word").agg(
        count("*").alias("n_near"), most_frequent
    )


def _resolve_roots(forms_df: DataFrame, checkpoint: Materialise) -> DataFrame:
    """Resolve each `root` by pointer jumping until convergence. Counts increase along a chain, ruling out cycles."""
    while True:
        parents_df = forms_df.where("form IS NOT NULL").selectExpr(
            "word AS root", "root AS further"
        )
        joined_df = checkpoint(
            join_lookup(forms_df, parents_df, "root", "left", spread_by="word"), "roots"
        )
        if joined_df.where("further IS NOT NULL").isEmpty():
            return forms_df
        forms_df = joined_df.withColumn("root", coalesce("further", "root")).select(
            *forms_df.columns
        )

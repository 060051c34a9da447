"""Template matching that verifies a licence family from a paragraph's word order, using only DataFrame functions.

A bag of n-grams cannot distinguish a grant from a mention or a negation, so two kinds of template are used. A standard
notice is aligned with the paragraph by the longest common subsequence of their word bigrams. A citation is a
non-negated grant phrase directly followed by one or more licence names. A name alone is not a match.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_join,
    array_remove,
    bit_count,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from heliotrip.llm import licence_texts as texts
from heliotrip.llm.frames import nested_literal, bind_once
from heliotrip.llm.licence_texts import LicenceFamily

_NON_WORD_PATTERN = "[^a-z0-9À-῿]+"
# Maximum number of bigrams that can be aligned in one machine word. Longer notices are split into several templates.
_MAX_TEMPLATE_BIGRAMS = 62
_NOTICES_SCHEMA = "map<string, array<struct<size: int, ones: long, named: boolean, places: map<string, long>>>>"


def tokenise_words(text: Column) -> Column:
    """Split text into lowercase words, normalising "licence" to "license"."""
    return array_remove(
        split(replace(lower(text), lit("licence"), lit("license")), _NON_WORD_PATTERN),
        "",
    )


def plain_words(text: str) -> list[str]:
    """Tokenise a template or training example. This is the pure Python equivalent of `tokenise_words`."""
    return re.sub(
        _NON_WORD_PATTERN, " ", text.lower().replace("licence", "license")
    ).split()


def word_bigrams(words: Column) -> Column:
    """Return the bigrams of a word array, in order."""
    next_words = F.slice(words, 2, size(words))
    return array_compact(
        zip_with(
            words, next_words, lambda word, next_word: concat(word, lit(" "), next_word)
        )
    )


@dataclass(frozen=True)
class LicenceTemplates:
    """Notice and citation templates for a set of licence families."""

    families: Mapping[str, LicenceFamily]

    def named(self, words: Column) -> Column:
        """Return the families whose full name appears anywhere in `words`."""
        return self._families_in(array_join(words, " "), short=False)

    def cited(self, text: Column) -> Column:
        """Return the families that a text grants. Abbreviations only match after an explicit licensing phrase."""
        name_pattern = _build_alternation_pattern(self._names(short=True))
        list_pattern = rf"((?: (?:{name_pattern}|{_build_alternation_pattern(texts.FILLER_WORDS)}|v?\d+\b))++)"
        grant_pattern = _build_alternation_pattern(
            [*texts.GRANT_PHRASES, *texts.WEAK_GRANT_PHRASES]
        )
        exclusion_prefix = _build_alternation_pattern(
            [*texts.NEGATIONS, *texts.OTHER_WORK_PHRASES]
        )
        exclusion_pattern = rf"{exclusion_prefix}(?: {_build_alternation_pattern(texts.AUXILIARIES)}){{0,3}} {grant_pattern}{list_pattern}"

        def find_citations(line: Column) -> Column:
            def extract_families(pattern: str, *, short: bool) -> Column:
                return self._families_in(
                    array_join(regexp_extract_all(line, lit(pattern), 1), ";"),
                    short=short,
                )

            strong = extract_families(
                _build_alternation_pattern(texts.GRANT_PHRASES) + list_pattern,
                short=True,
            )
            weak = extract_families(grant_pattern + list_pattern, short=False)
            return concat(
                strong, weak, extract_families(texts.CC_MARK_PATTERN, short=True)
            )

        words = tokenise_words(
            regexp_replace(text, texts.LICENCE_LABEL_PATTERN, "license is ")
        )
        return bind_once(
            regexp_replace(array_join(words, " "), exclusion_pattern, ";"),
            find_citations,
        )

    def aligned(
        self, family: Column, bigrams: Column, named_families: Column
    ) -> Column:
        """Return the count (`n_pairs`) and fraction (`share`) of bigrams matched in order for each notice of a family.

        Notices of related families differ mainly in the licence name, so a notice that contains a name only matches if
        its family is in `named_families`. Each bigram takes one step of the bit-vector LCS algorithm of Crochemore,
        Iliopoulos, Pinzon and Reid (2001).
        """

        def align(notice: Column) -> Column:
            def advance_lcs(state: Column, bigram: Column) -> Column:
                matches = state.bitwiseAND(
                    coalesce(try_element_at(notice.places, bigram), lit(0))
                )
                return (
                    (state + matches).bitwiseOR(state - matches).bitwiseAND(notice.ones)
                )

            lcs_length = notice["size"] - bit_count(
                aggregate(bigrams, notice.ones, advance_lcs)
            )
            lcs_length = when(
                ~notice.named | array_contains(named_families, family), lcs_length
            ).otherwise(0)
            return bind_once(
                lcs_length,
                lambda n: struct(
                    n.alias("n_pairs"), (n / notice["size"]).alias("share")
                ),
            )

        notices = {
            name: list(_build_notice_templates(definition))
            for name, definition in self.families.items()
        }
        return transform(nested_literal(notices, _NOTICES_SCHEMA)[family], align)

    def _names(self, *, short: bool) -> dict[str, str]:
        return {
            " ".join(plain_words(name)): family
            for family, definition in self.families.items()
            for name in (
                *definition.names,
                *(definition.abbreviations if short else ()),
            )
        }

    def _families_in(self, line: Column, *, short: bool) -> Column:
        name_to_family = self._names(short=short)
        matches = regexp_extract_all(
            line, lit(_build_alternation_pattern(name_to_family)), 0
        )
        return transform(
            matches,
            lambda name: nested_literal(name_to_family, "map<string, string>")[name],
        )


def _build_alternation_pattern(phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the phrases on word boundaries, preferring the longest."""
    normalised = sorted(
        (" ".join(plain_words(phrase)) for phrase in phrases), key=len, reverse=True
    )
    return rf"\b(?:{'|'.join(normalised) or '(?!)'})\b"


def _build_notice_templates(family: LicenceFamily) -> Iterable[dict[str, object]]:
    """Yield the templates for a family's notices, mapping each bigram to a bitmask of its positions."""
    for words in map(plain_words, family.notices):
        contains_name = any(
            " ".join(plain_words(name)) in " ".join(words) for name in family.names
        )
        bigrams = list(map(" ".join, pairwise(words)))
        for chunk in (
            bigrams[i : i + _MAX_TEMPLATE_BIGRAMS]
            for i in range(0, len(bigrams), _MAX_TEMPLATE_BIGRAMS)
        ):
            position_masks: dict[str, int] = defaultdict(int)
            for position, bigram in enumerate(chunk):
                position_masks[bigram] |= 1 << position
            yield {
                "size": len(chunk),
                "ones": (1 << len(chunk)) - 1,
                "named": contains_name,
                "places": position_masks,
            }

"""Synthetic labelled paragraphs for the licence classifier, generated from the text in `licence_texts`."""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from itertools import product

from heliotrip.llm import licence_texts as texts
from heliotrip.llm.licence_texts import UNKNOWN, LicenceFamily

# One in this many sentence templates, hard negatives and background paragraphs is held out for calibration.
HOLDOUT_MODULUS = 4

_GRANTS_PER_MENTION = 4
# Notices make up a fixed fraction of a family's examples, however many it has, so its names stay well represented.
_NOTICE_SHARE = 0.3


def select_split(items: Sequence, *, held_out: bool) -> list:
    """Return the held-out or training split of `items`."""
    return [
        item
        for n, item in enumerate(items, 1)
        if (n % HOLDOUT_MODULUS == 0) == held_out
    ]


def generate_examples(
    families: Mapping[str, LicenceFamily],
    background: Sequence[str],
    n_per_family: int,
    *,
    held_out: bool,
) -> Iterator[tuple[str, str]]:
    """Yield (label, text) examples for training or calibration.

    Positives are citations and corrupted notices. Negatives are mentions, negated grants, unknown licences, hard
    negatives and background text. Held-out examples use different wording, so calibration is based on unseen text.
    """
    rng = random.Random(held_out)
    background, sentence_templates, mention_templates, hard_negatives = (
        select_split(items, held_out=held_out)
        for items in (
            background,
            texts.SENTENCE_TEMPLATES,
            texts.MENTION_TEMPLATES,
            texts.HARD_NEGATIVES,
        )
    )
    all_names = [
        name
        for family in families.values()
        for name in (*family.names, *family.abbreviations)
    ] or ["Other"]

    def make_citation(name: str, grants: Sequence[str], negation: str = "") -> str:
        words = (
            negation,
            rng.choice(grants),
            rng.choice(["the", "the", "a", ""]),
            name,
            rng.choice(texts.VERSION_SUFFIXES),
        )
        return rng.choice(sentence_templates).format(" ".join(words))

    def make_licence_tag(name: str) -> str:
        return f"{rng.choice(['License:', 'SPDX-License-Identifier:'])} {name}"

    def make_random_name() -> str:
        """Generate a unique name, so the model does not associate any specific word with unknown licences."""
        return f"Q{rng.getrandbits(48):x}"

    def make_positive_example(family: LicenceFamily) -> str:
        names = [*family.names, *family.abbreviations]
        if not names or (family.notices and rng.random() < _NOTICE_SHARE):
            return _corrupt_notice(rng.choice(family.notices), rng)
        licence = rng.choice(names)
        if licence.startswith("CC") and rng.random() < 0.4:
            return f"{licence} {rng.randint(1, 4)}.0"
        if rng.random() < 0.25:
            return make_licence_tag(licence)
        cited_names = (
            licence
            if rng.random() < 0.9
            else " or the ".join(rng.sample([licence, rng.choice(all_names)], 2))
        )
        return make_citation(
            cited_names,
            (
                texts.WEAK_GRANT_PHRASES
                if licence in family.names and rng.random() < 0.5
                else texts.GRANT_PHRASES
            ),
        )

    def maybe_add_context(text: str) -> str:
        return (
            f"{rng.choice(background)} {text}"
            if background and rng.random() < 0.5
            else text
        )

    for label, family in families.items():
        yield from (
            (label, maybe_add_context(make_positive_example(family)))
            for _ in range(n_per_family)
        )
        # Minimal citations force the model to learn the family from each name, without a template or version.
        minimal_citations = product(
            select_split(texts.GRANT_PHRASES, held_out=held_out),
            (*family.names, *family.abbreviations),
        )
        yield from ((label, " ".join(citation)) for citation in minimal_citations)
    for i in range(n_per_family):
        suffix = rng.choice(
            ["License", "Public License", "Software License", "General License"]
        )
        for grants in (texts.GRANT_PHRASES, texts.WEAK_GRANT_PHRASES):
            yield UNKNOWN, maybe_add_context(
                make_citation(f"{make_random_name()} {suffix}", grants)
            )
        yield from (
            (
                UNKNOWN,
                maybe_add_context(_corrupt_notice(rng.choice(hard_negatives), rng)),
            )
            for _ in range(2)
        )
        yield from ((UNKNOWN, maybe_add_context("")) for _ in range(2))
        # Undersample these negatives: template matching rejects false positives but cannot recover false negatives.
        if i % _GRANTS_PER_MENTION == 0:
            yield UNKNOWN, maybe_add_context(
                make_citation(
                    rng.choice(all_names),
                    texts.GRANT_PHRASES,
                    rng.choice(texts.NEGATIONS),
                )
            )
            yield UNKNOWN, maybe_add_context(make_licence_tag(make_random_name()))
            yield UNKNOWN, maybe_add_context(
                rng.choice(mention_templates).format(rng.choice(all_names))
            )
    yield from ((UNKNOWN, paragraph) for paragraph in background)


def _corrupt_notice(notice: str, rng: random.Random) -> str:
    """Randomly crop a long notice to at least a quarter and apply word dropout. Capitalised words are always kept."""
    words = notice.split()
    if len(words) < 8:
        return notice
    length = rng.randint(max(len(words) // 4, 5), len(words))
    start = rng.randint(0, len(words) - length)
    kept_indices = {i for i in range(start, start + length) if rng.random() > 0.1}
    return " ".join(
        word for i, word in enumerate(words) if i in kept_indices or word[0].isupper()
    )

"""Brute-force reference implementations that define each operator's expected output."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from functools import cache
from itertools import combinations, groupby
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpora import Docs, get_vocabulary_path

# The published pre-tokenisation regex for GPT-2-style vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def shingles(text: str | None, width: int = 5) -> frozenset[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    )


def find_similar_pairs(
    sets: list[frozenset], threshold_percent: int = 75
) -> dict[tuple[int, int], float]:
    pairs = (
        (i, j, len(sets[i] & sets[j])) for i, j in combinations(range(len(sets)), 2)
    )
    pair_sizes = (
        (i, j, overlap, len(sets[i]) + len(sets[j]) - overlap)
        for i, j, overlap in pairs
        if overlap
    )
    return {
        (i, j): overlap / union
        for i, j, overlap, union in pair_sizes
        if 100 * overlap >= threshold_percent * union
    }


def find_near_duplicate_groups(
    docs: Docs, width: int = 5, threshold_percent: int = 75
) -> list[tuple[int | None, int, int | None]]:
    sets = [shingles(text, width) for _, text in docs]
    labels = list(range(len(docs)))
    for i, j in find_similar_pairs(sets, threshold_percent):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    ids_by_label = defaultdict(list)
    for (doc_id, _), label in zip(docs, labels):
        ids_by_label[label] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, len(shingle_set), min(ids_by_label[label], default=None))
        for (doc_id, _), shingle_set, label in zip(docs, sets, labels)
    ]


def compute_removal_masks(
    docs: Docs, min_length: int = 100
) -> dict[tuple[int | None, str | None], bytearray]:
    """Return a mask for each distinct row, where 1 marks a byte to remove as part of a duplicate substring."""
    seen, masks = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        masks[doc_id, text] = mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
    return masks


def apply_removal_mask(text: str | None, mask: bytearray) -> bytes:
    return bytes(
        byte for byte, is_removed in zip((text or "").encode(), mask) if not is_removed
    )


def split_benchmark_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def compute_contamination(
    docs: Docs, benchmark_items: Docs, width: int = 10
) -> list[tuple[int | None, int, int, list[str]]]:
    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = split_benchmark_words(text)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + width])].add(
                "" if item_id is None else str(item_id)
            )
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in docs:
        words = split_benchmark_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids))
        )
    return results


@cache
def tiktoken_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = map(str.split, Path(get_vocabulary_path(name)).read_text().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_with_reference_tokenizer(
    texts: list[str | None], name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle_leaf(row: Sequence[object]) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_merkle_tree(
    nodes: list[str], fan_in: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each node's inclusion proof: its left and right siblings at every level."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    groups = [nodes[i : i + fan_in] for i in range(0, len(nodes), fan_in)]
    root, parent_proofs = build_merkle_tree(
        [digest(*group) for group in groups], fan_in
    )
    group_steps = [
        [("".join(group[:i]), "".join(group[i + 1 :])) for i in range(len(group))]
        for group in groups
    ]
    return root, [
        [step, *parent_proof]
        for steps, parent_proof in zip(group_steps, parent_proofs)
        for step in steps
    ]


def build_merkle_manifest(
    rows: Sequence[tuple], fan_in: int = 3
) -> tuple[str, list[tuple]]:
    """Return the root and ordered (id, leaf, subroot, proof) entries for rows of the form (id, source, ...)."""
    rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, merkle_leaf(row))
    )
    rows.sort(key=lambda row: (row[1] is not None, (row[1] or "").encode()))
    source_groups = [list(group) for _, group in groupby(rows, lambda row: row[1])]
    subtrees = [
        build_merkle_tree([*map(merkle_leaf, source_rows)], fan_in)
        for source_rows in source_groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fan_in
    )
    return root, [
        (row[0], merkle_leaf(row), subroot, proof + subroot_proof)
        for source_rows, (subroot, proofs), subroot_proof in zip(
            source_groups, subtrees, subroot_proofs
        )
        for row, proof in zip(source_rows, proofs)
    ]


def compute_root_from_proof(node_hash: str, proof: Iterable[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        node_hash = digest(left_siblings, node_hash, right_siblings)
    return node_hash


def extract_words(text: str | None) -> list[str]:
    return re.findall("[a-z\u00c0-\u00ff]+", (text or "").encode().lower().decode())


def find_spelling_variants(
    words: Iterable[str], min_length: int = 5, min_count: int = 3
) -> list[tuple]:
    """Try every single-character edit and return (word, preferred form, root, count, neighbour count, form count) rows."""
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = ["", *set("".join(counts))]
    neighbours, forms = {}, {}
    for word, n in counts.items():
        splits = [
            (word[:i], word[i + skip :])
            for i in range(len(word) + 1)
            for skip in (0, 1)
        ]
        neighbours[word] = {
            edit
            for left, right in splits
            for letter in alphabet
            if (edit := left + letter + right) in counts
        } - {word}
        most_frequent = min(
            neighbours[word],
            key=lambda neighbour: (-counts[neighbour], neighbour),
            default=None,
        )
        forms[word] = (
            most_frequent if most_frequent and counts[most_frequent] >= 2 * n else None
        )

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]

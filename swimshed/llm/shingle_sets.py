"""Word n-gram shingling, and pairwise Jaccard comparison of a bounded number of shingle sets within a task."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import xxhash

from swimshed.llm.batches import extend_hash

SHINGLES_PER_STEP = 2048


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate settings: documents are linked if their word n-gram sets have Jaccard similarity >= `threshold`.

    Text is lower-cased and split on ASCII whitespace, and is never truncated. A text with fewer than `ngram` words
    forms a single shingle, and one that is null or has no words is never linked. A pair exactly at the threshold is
    detected with probability `recall`, and more similar pairs are far less likely to be missed. Each task compares
    two blocks of about `block_shingles` shingles at a time.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.9999
    max_hashes: int = 288
    block_shingles: int = 250_000

    def shingles(self, text: str) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's word n-grams."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().encode().split()), np.uint64
        )
        size = min(self.ngram, len(word_hashes))
        columns = (
            word_hashes[offset : len(word_hashes) - size + 1 + offset]
            for offset in range(size)
        )
        hashes = np.sort(reduce(extend_hash, columns)) if size else word_hashes
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def links(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return the similarity graph's adjacency matrix, without self-loops. The sets must be non-empty."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        intersections = _intersection_sizes(shingle_sets)
        adjacency = (
            intersections / (sizes[:, None] + sizes - intersections) >= self.threshold
        )
        np.fill_diagonal(adjacency, False)
        return adjacency


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, given an adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute the intersection size of each pair of different sets by multiplying their incidence matrix in chunks."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(hashes) for hashes in shingle_sets]
    )[order]
    is_duplicate = np.append(False, shingles[1:] == shingles[:-1])
    is_shared = is_duplicate | np.roll(is_duplicate, -1)
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[is_shared]) - 1
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)))
    for start in range(0, columns.max(initial=-1) + 1, SHINGLES_PER_STEP):
        chunk = slice(*np.searchsorted(columns, [start, start + SHINGLES_PER_STEP]))
        incidence = np.zeros((len(shingle_sets), SHINGLES_PER_STEP), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections

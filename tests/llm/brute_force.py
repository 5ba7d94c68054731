"""Brute-force reference implementations of the operators, for comparison on small inputs."""

from __future__ import annotations

import itertools
import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LICENSE_LABELS = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(words: Sequence[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def match_license_names(text: str | None) -> tuple:
    """Find exact license name matches and return (n_words, n_base, first_word, last_word, base_labels)."""
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER_CASE)
    )
    matches = [
        (start, label)
        for name, label in LICENSE_LABELS.items()
        for start, window in enumerate(sliding_windows(words, name.count(" ") + 1))
        if " ".join(window) == name
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def remove_duplicate_windows(texts: Sequence[str | None], size: int) -> list[list[str]]:
    """Return each text's words, excluding those in any window that occurs more than once in the corpus."""
    documents = [split_words(text) for text in texts]
    window_counts = Counter(
        window for words in documents for window in sliding_windows(words, size)
    )
    deduplicated = []
    for words in documents:
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, size))
            if window_counts[window] > 1
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(size)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def base_measures(text: str | None) -> tuple:
    """Return the base quality metrics (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_repeated = len(words) - len(remove_duplicate_windows([text], 5)[0])
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )


def build_shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(LOWER_CASE))
    return set(sliding_windows(words, min(size, len(words)))) if words else set()


def connected_components(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[tuple[int | None, int]]:
    """Return (minimum id in its component, degree) for each row, given edges as pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    degrees = Counter()
    for left, right in edges:
        degrees.update([left, right])
        if components[left] is not components[right]:
            components[left] |= components[right]
            for row in components[right]:
                components[row] = components[left]
    min_ids = [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
    return [(min_ids[row], degrees[row]) for row in range(len(ids))]


def jaccard_classes(
    rows: Sequence[tuple[int | None, str | None]],
    threshold_pct: int = 75,
    size: int = 5,
) -> list[tuple]:
    sets = [build_shingles(text, size) for _, text in rows]
    postings = defaultdict(list)
    overlaps = Counter()
    for row, shingles in enumerate(sets):
        for shingle in shingles:
            postings[shingle].append(row)
    for posting_list, n_shingles in Counter(map(tuple, postings.values())).items():
        overlaps.update(
            dict.fromkeys(itertools.combinations(posting_list, 2), n_shingles)
        )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]
    ids = [doc_id for doc_id, _ in rows]
    return [
        (doc_id, len(shingles), *result)
        for doc_id, shingles, result in zip(ids, sets, connected_components(ids, edges))
    ]


def cosine_clusters(
    rows: Sequence[tuple[int | None, list | None, int | None]],
) -> list[tuple]:
    groups, edges = defaultdict(list), []
    for row, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        ):
            groups[label, len(vector)].append(row)
    for members in groups.values():
        vectors = np.array([rows[row][1] for row in members], np.float32).astype(float)
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        edges += [
            (members[a], members[b])
            for a, b in zip(*np.nonzero(np.triu(vectors @ vectors.T >= 0.98, 1)))
        ]
    ids = [row[0] for row in rows]
    return [
        (vec_id, degree, min_id, vec_id == min_id)
        for vec_id, (min_id, degree) in zip(ids, connected_components(ids, edges))
    ]


def mix_targets(
    sizes: dict[str | None, int], max_epochs: float = 3
) -> dict[str | None, float]:
    """Compute targets under cyclic weights 1, 2, 3, capping one source at a time and redistributing the rest."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([1, 2, 3])))
    targets = {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        targets[over_cap[0]] = float(max_epochs * sizes[over_cap[0]])
        del weights[over_cap[0]]
    return targets

"""Brute-force reference implementations of the operators, for small inputs."""

import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
from xxhash import xxh64_intdigest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        pos + i
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def deduplicated_lines(
    texts: Mapping[int, str | None], window_size: int = 3
) -> dict[int, str | None]:
    """Return each text with previously seen line windows removed, processing texts in id order."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [pos for pos, line in enumerate(lines) if WORD.search(line)]
        for start in range(len(non_blank) - window_size + 1):
            positions = non_blank[start : start + window_size]
            window = tuple(lines[pos] for pos in positions)
            if window in seen:
                removed.update(range(positions[0], positions[-1] + 1))
            seen.add(window)
        remaining_lines = [line for pos, line in enumerate(lines) if pos not in removed]
        result[doc_id] = None if text is None else "\n".join(remaining_lines)
    return result


def compute_simhash(text: str | None, shingle_size: int = 4) -> int:
    """Return the unsigned 64-bit SimHash of a text."""
    words = WORD.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    shingles = [" ".join(words[pos : pos + shingle_size]).encode() for pos in starts]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_near_pairs(
    fingerprints: Sequence[int], max_distance: int
) -> list[tuple[int, int]]:
    """Return the index pairs of unsigned fingerprints within Hamming distance ``max_distance``."""
    keys = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(keys[:, None] ^ keys) <= max_distance)
    ).tolist()


def connected_components(
    nodes: Iterable[int], edges: Iterable[Sequence[int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def simhash_components(
    texts: Mapping[int, str | None], max_distance: int = 4
) -> dict[int, int]:
    """Map each document id to the smallest id in its cluster of near duplicates."""
    ids = list(texts)
    pairs = find_near_pairs(
        [compute_simhash(text) for text in texts.values()], max_distance
    )
    return connected_components(ids, [(ids[a], ids[b]) for a, b in pairs])


def best_fit_bin_sizes(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the bin sizes from sequential best-fit decreasing packing, in ascending order."""
    bin_sizes = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (size for size in bin_sizes if size + length <= capacity), default=None
        )
        if best_fit is None:
            bin_sizes.append(length)
        else:
            bin_sizes[bin_sizes.index(best_fit)] += length
    return sorted(bin_sizes)

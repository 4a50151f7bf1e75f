"""Connect 64-bit keys within a small Hamming distance by traversing pairs of binary trie nodes.

A sorted array serves as an implicit trie: a node is a range of keys, and its depth is the length of
their common prefix. Nodes are traversed in pairs, and a pair is pruned as soon as the number of
differing bits in the two prefixes exceeds the error budget.
"""

import numpy as np

KEY_BITS = 64

_MAX_PAIRS_PER_BATCH = 1 << 16


class ErrorBudget:
    """The maximum number of differing bits allowed for a node pair at each trie depth.

    The 64 bits are treated as a ring split into ``max_distance + 1`` segments. By the cycle lemma,
    any two keys within ``max_distance`` have a starting segment from which, for every n, the next n
    segments contain fewer than n differences. With one trie per starting segment, the budget can
    therefore grow by one bit per segment without missing a pair. Allowing the full budget at the
    root would prune almost no shallow pairs.
    """

    def __init__(self, max_distance: int) -> None:
        if not 0 <= max_distance < KEY_BITS:
            raise ValueError(f"The distance must be from 0 to {KEY_BITS - 1} bits")
        num_segments = max_distance + 1
        # The first depths[n] bits may contain at most n differences.
        self.depths = [
            KEY_BITS * (segment + 1) // num_segments for segment in range(num_segments)
        ]
        self.rotations = [0, *self.depths[:-1]]

    def allows(self, diff_masks: np.ndarray) -> np.ndarray:
        """Check whether each mask of differing bits is within the budget at every depth."""
        within_budget = [
            np.bitwise_count(diff_masks >> (KEY_BITS - depth)) <= max_errors
            for max_errors, depth in enumerate(self.depths)
        ]
        return np.logical_and.reduce(within_budget)


class _UnionFind:
    """Union-find over array indices that can also check whether whole ranges are connected."""

    def __init__(self, size: int) -> None:
        self.roots = np.arange(size)
        self._runs = np.arange(size)

    def holds(self, pairs: np.ndarray) -> np.ndarray:
        a_first, a_last, b_first, b_last = self._runs[pairs]
        same_root = self.roots[pairs[0]] == self.roots[pairs[2]]
        return same_root & (a_first == a_last) & (b_first == b_last)

    def connect(self, edges: np.ndarray) -> None:
        if not edges.size:
            return
        while edges.size:
            edges = np.sort(self.roots[edges], axis=0)
            edges = edges[:, edges[0] != edges[1]]
            np.minimum.at(self.roots, edges[1], edges[0])
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents
        self._runs = np.cumsum(np.diff(self.roots, prepend=0) != 0)


def connect_near_keys(
    keys: np.ndarray,
    offsets: np.ndarray,
    is_cross_join: np.ndarray,
    budget: ErrorBudget,
) -> np.ndarray:
    """Return, for each key, the index of the first key in its connected component.

    Keys are connected when their difference is within ``budget``. ``offsets`` splits the keys into
    cells of sorted, distinct values. A cell is either one node, which is self-joined, or two nodes,
    which are cross-joined. Node pairs that are already connected are pruned, so a dense cluster of
    keys does not require comparing every pair.
    """
    first, last = offsets[:-1], offsets[1:] - 1
    middle = _find_right_child_start(keys, first, last)
    cross_pairs = [first, middle - 1, middle, last]
    self_pairs = [first, last, first, last]
    stack = [np.where(is_cross_join, cross_pairs, self_pairs)]
    union_find = _UnionFind(len(keys))
    while stack:
        pairs = stack.pop()
        if pairs.shape[1] > _MAX_PAIRS_PER_BATCH:
            stack += np.array_split(pairs, 2, axis=1)
            continue
        a_first, a_last, b_first, b_last = keys[pairs]
        a_suffix_mask = _mask_from_highest_bit(a_first ^ a_last)
        b_suffix_mask = _mask_from_highest_bit(b_first ^ b_last)
        suffix_mask = a_suffix_mask | b_suffix_mask
        is_candidate = budget.allows(
            (a_first ^ b_first) & ~suffix_mask
        ) & ~union_find.holds(pairs)
        union_find.connect(pairs[::2, is_candidate & (suffix_mask == 0)])
        shallower_first = np.where(
            a_suffix_mask >= b_suffix_mask, pairs, pairs[[2, 3, 0, 1]]
        )
        if (
            internal_pairs := shallower_first[:, is_candidate & (suffix_mask != 0)]
        ).size:
            stack.append(_child_pairs(keys, internal_pairs))
    return union_find.roots


def _child_pairs(keys: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Split the first node of each pair into its children. A self-pair yields three pairs."""
    first, last = pairs[:2]
    middle = _find_right_child_start(keys, first, last)
    left = np.stack([first, middle - 1])
    right = np.stack([middle, last])
    is_self_pair = first == pairs[2]
    sibling_pairs = np.vstack([left, right])[:, is_self_pair]
    child_pairs = [
        np.vstack([child, np.where(is_self_pair, child, pairs[2:])])
        for child in (left, right)
    ]
    return np.hstack([sibling_pairs, *child_pairs])


def _find_right_child_start(
    keys: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Binary search each node for the index of its first key with a 1 after the common prefix."""
    lower_bound = keys[last] & ~(_mask_from_highest_bit(keys[first] ^ keys[last]) >> 1)
    while (last - first > 1).any():
        middle = (first + last) // 2
        in_right_child = keys[middle] >= lower_bound
        first = np.where(in_right_child, first, middle)
        last = np.where(in_right_child, middle, last)
    return last


def _mask_from_highest_bit(bits: np.ndarray) -> np.ndarray:
    """Return a mask covering the highest set bit and all lower bits."""
    for shift in (1, 2, 4, 8, 16, 32):
        bits = bits | bits >> shift
    return bits

"""Deep-shallow string sorting (Manzini and Ferragina, Algorithmica 2004) for the suffixes within a task.

Multikey quicksort is fast on the first bytes but slow on long common prefixes. It therefore stops at a
shallow depth, and remaining ties are resolved with a blind trie, which inserts each string with a single
full comparison regardless of the common prefix length.
"""

from collections.abc import Sequence

import numpy as np

SHALLOW_DEPTH = 32
_DIGIT_BYTES = 8


def rank_strings(strings: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's dense rank and the longest common prefix (LCP) array of the sorted distinct strings."""
    ordered = deep_shallow_sort(list(set(strings)))
    ranks = {string: rank for rank, string in enumerate(ordered)}
    lcps = [0, *map(common_prefix, ordered, ordered[1:])]
    return np.array([ranks[string] for string in strings]), np.array(lcps)


def deep_shallow_sort(
    strings: list[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[bytes]:
    """Return ``strings`` in ascending order. The input strings must be distinct."""
    ordered, stack = [], [(strings, 0)]
    while stack:
        group, depth = stack.pop()
        if len(group) < 2:
            ordered += group
        elif depth >= shallow_depth:
            ordered += _blind_trie_sort(group)
        else:
            end = depth + _DIGIT_BYTES
            pivot = group[len(group) // 2][depth:end]
            less, equal, greater = [], [], []
            for string in group:
                digit = string[depth:end]
                (less if digit < pivot else greater if digit > pivot else equal).append(
                    string
                )
            stack += [(greater, depth), (equal, end), (less, depth)]
    return ordered


def common_prefix(a: bytes, b: bytes) -> int:
    """Return the length in bytes of the longest common prefix of two strings."""
    length = min(len(a), len(b))
    difference = int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])
    return length - (difference.bit_length() + 7) // 8


def _blind_trie_sort(strings: list[bytes]) -> list[bytes]:
    """Sort with a blind trie. Leaves are strings; internal nodes are (mismatch offset, children by byte) tuples."""
    root = {b"": strings[0]}
    for string in strings[1:]:
        candidate = root[b""]
        while isinstance(candidate, tuple):
            offset, children = candidate
            candidate = children.get(string[offset : offset + 1]) or next(
                iter(children.values())
            )
        lcp = common_prefix(string, candidate)
        siblings, label = root, b""
        while isinstance(node := siblings[label], tuple) and node[0] < lcp:
            siblings, label = node[1], string[node[0] : node[0] + 1]
        if not (isinstance(node, tuple) and node[0] == lcp):
            node = siblings[label] = (lcp, {candidate[lcp : lcp + 1]: node})
        node[1][string[lcp : lcp + 1]] = string

    ordered, stack = [], [root[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, tuple):
            stack += [node[1][label] for label in sorted(node[1], reverse=True)]
        else:
            ordered.append(node)
    return ordered

"""A double-array trie over byte strings (Aoe, 1989), with lookups vectorised over start offsets."""

from collections import deque
from collections.abc import Mapping
from itertools import groupby
from typing import NamedTuple

import numpy as np

ROOT = 0
NONE = -1


class Trie(NamedTuple):
    """A trie where node n transitions to ``base[n] + b`` on byte b if that node's ``check`` is n.

    ``value`` holds the id of the key that ends at each node.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray


def build_trie(key_ids: Mapping[bytes, int]) -> Trie:
    """Build a trie from a mapping of non-empty byte strings to integer ids."""
    used = bytearray(b"\1")
    base, check, value = {}, {}, {}
    # Use two search cursors, so single children backfill the gaps left by larger sibling groups.
    search_from = {True: 0, False: 0}
    queue = deque([(ROOT, 0, sorted(key_ids))])
    while queue:
        node, depth, keys = queue.popleft()
        if keys and len(keys[0]) == depth:
            value[node], keys = key_ids[keys[0]], keys[1:]
        children = {
            byte: list(group) for byte, group in groupby(keys, lambda key: key[depth])
        }
        if not children:
            continue
        min_byte = min(children)
        has_one_child = len(children) == 1
        offset = max(search_from[has_one_child] - min_byte, 0)
        while any(
            offset + byte < len(used) and used[offset + byte] for byte in children
        ):
            offset += 1
        base[node], search_from[has_one_child] = offset, offset + min_byte
        used.extend(bytes(max(offset + 256 - len(used), 0)))
        for byte, group in children.items():
            used[offset + byte], check[offset + byte] = 1, node
            queue.append((offset + byte, depth + 1, group))

    def to_dense(entries: dict[int, int], default: int) -> np.ndarray:
        array = np.full(max(len(used), 256), default, np.int32)
        array[list(entries)] = list(entries.values())
        return array

    return Trie(to_dense(base, 0), to_dense(check, NONE), to_dense(value, NONE))


def find_keys(trie: Trie, data: np.ndarray) -> list[np.ndarray]:
    """For each key length 1, 2, ..., return the id of the key ending at each byte, or ``NONE``."""
    matches = []
    positions = np.arange(len(data))
    nodes = np.full(len(data), ROOT, np.int32)
    while len(positions):
        children = trie.base.take(nodes) + data.take(positions)
        valid_indices = np.flatnonzero(trie.check.take(children) == nodes)
        positions = positions.take(valid_indices)
        nodes = children.take(valid_indices)
        matches.append(np.full(len(data), NONE, np.int32))
        matches[-1][positions] = trie.value.take(nodes)
        in_bounds_count = np.searchsorted(positions, len(data) - 1)
        positions = positions[:in_bounds_count] + 1
        nodes = nodes[:in_bounds_count]
    return matches

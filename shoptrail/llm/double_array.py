"""Double-array trie of byte strings (Aoe, 1989) with vectorised matching from many positions at once."""

from collections import deque
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np

_ROOT = 0
_NONE = -1
_LABELS = 256


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Trie in which a byte transitions from node ``n`` to slot ``base[n] + byte`` if ``check[slot] == n``."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, values: Mapping[bytes, int]) -> "DoubleArrayTrie":
        """Build a trie, assigning each node the lowest base at which all its child slots are free."""
        bases, checks, terminal_values = {}, {}, {}
        occupied_mask = 1 << _ROOT
        queue = deque([(_ROOT, 0, sorted(values))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                terminal_values[node] = values[keys.pop(0)]
            children = {
                label: list(group)
                for label, group in groupby(keys, lambda key: key[depth])
            }
            conflict_mask = 0
            for label in children:
                conflict_mask |= occupied_mask >> label
            bases[node] = base = (conflict_mask ^ (conflict_mask + 1)).bit_length() - 1
            for label, group in children.items():
                occupied_mask |= 1 << base + label
                checks[base + label] = node
                queue.append((base + label, depth + 1, group))
        arrays = np.full((3, occupied_mask.bit_length() + _LABELS), _NONE, np.int32)
        for array, entries in zip(arrays, (bases, checks, terminal_values)):
            array[list(entries)] = list(entries.values())
        return cls(*arrays)

    def matches(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, exclusive end and value of every key occurrence within a row of ``data``."""
        is_row_end = np.zeros(len(data) + 1, bool)
        is_row_end[bounds] = True
        positions = np.arange(len(data), dtype=np.int32)
        nodes = np.full_like(positions, _ROOT)
        matches_by_length = [(positions[:0],) * 3]
        while len(positions):
            slots = self.base[nodes] + data[positions]
            has_transition = self.check[slots] == nodes
            positions = positions[has_transition] + 1
            nodes = slots[has_transition]
            values = self.value[nodes]
            ends = positions[values != _NONE]
            matches_by_length.append(
                (ends - len(matches_by_length), ends, values[values != _NONE])
            )
            is_active = ~is_row_end[positions]
            positions = positions[is_active]
            nodes = nodes[is_active]
        return tuple(map(np.concatenate, zip(*matches_by_length)))

"""Many texts walked in step through one table of states, a byte of each at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class Lanes:
    """Stretches of ``codes`` from ``starts`` to ``ends``, longest first; ``order`` says which stretch a lane holds."""

    def __init__(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        sizes = ends - starts
        self.order = np.argsort(-sizes, kind="stable")
        self.codes, self.starts, self.sizes = codes, starts[self.order], sizes[self.order]

    def steps(self, block: int = 64) -> Iterator[np.ndarray]:
        """At each step, the next byte of every lane that still has one; these are always the first lanes."""
        longest = int(self.sizes[0]) if len(self.sizes) else 0
        active = np.searchsorted(-self.sizes, -np.arange(longest), "left")
        for low in range(0, longest, block):
            high = min(low + block, longest)
            rows = np.minimum(self.starts[: active[low]] + np.arange(low, high)[:, None], len(self.codes) - 1)
            symbols = self.codes[rows]
            for step in range(low, high):
                yield symbols[step - low, : active[step]]

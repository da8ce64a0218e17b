"""Minimal acyclic transducers: sorted terms as one small graph that also numbers them."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass
class Transducer:
    """Terms share the states of their beginnings and of their endings.

    An arc carries a byte and the number of terms that sort before all terms through it,
    among those that pass its state. Added up along a term, these give its place.
    """

    codes: np.ndarray  # state * 256 + byte of every arc, ascending
    targets: np.ndarray
    skips: np.ndarray
    final: np.ndarray  # whether a term may end in a state
    root: int

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From distinct terms in ascending order."""
        known: dict[tuple, int] = {}  # finished states by what may follow them
        sizes: list[int] = []  # terms that a state leads to

        def finish(ends: bool, arcs: list[tuple[int, int]]) -> int:
            key = (ends, *arcs)
            if key not in known:
                known[key] = len(sizes)
                sizes.append(ends + sum(sizes[target] for _, target in arcs))
            return known[key]

        path, before = [[False, []]], b""  # open states along the latest term
        for term in terms:
            same = next((i for i, (a, b) in enumerate(zip(before, term, strict=False)) if a != b), min(len(before), len(term)))
            while len(path) > same + 1:
                target = finish(*path.pop())
                path[-1][1].append((before[len(path) - 1], target))
            path.extend([False, []] for _ in term[same:])
            path[-1][0] = True
            before = term
        while len(path) > 1:
            target = finish(*path.pop())
            path[-1][1].append((before[len(path) - 1], target))
        root = finish(*path[0])

        codes, targets, skips = [], [], []
        for state, (ends, *arcs) in enumerate(known):
            skip = int(ends)
            for byte, target in arcs:
                codes.append(state * 256 + byte)
                targets.append(target)
                skips.append(skip)
                skip += sizes[target]
        final = np.fromiter((key[0] for key in known), bool, len(known))
        return cls(np.array(codes, np.int64), np.array(targets, np.int32), np.array(skips, np.int64), final, root)

    def places(self, words: pa.LargeBinaryArray) -> np.ndarray:
        """The place of each word among the terms, or -1; all words advance byte by byte together."""
        _, bounds, data = words.buffers()
        bounds = np.frombuffer(bounds, np.int64)[words.offset : words.offset + len(words) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        found = np.full(len(words), -1)
        word, at, state, place = np.arange(len(words)), bounds[:-1], np.full(len(words), self.root), np.zeros(len(words), np.int64)
        while len(word):
            ended = at == bounds[word + 1]
            hit = ended & self.final[state]
            found[word[hit]] = place[hit]
            word, at, state, place = word[~ended], at[~ended], state[~ended], place[~ended]
            if not len(self.codes):
                break
            code = state * 256 + data[at]
            arc = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            goes_on = self.codes[arc] == code
            arc, word, at = arc[goes_on], word[goes_on], at[goes_on] + 1
            state, place = self.targets[arc].astype(np.int64), place[goes_on] + self.skips[arc]
        return found

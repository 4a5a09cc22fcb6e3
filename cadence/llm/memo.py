"""Per-word results computed once for each distinct word of a task."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from cadence.llm.words import Words

#: Distinct words a task remembers before it starts afresh.
REMEMBERED = 400_000


class WordMemo:
    """Values of distinct words, each a run of one flat array, kept from slice to slice.

    `compute(words, which)` returns the values of the chosen words, one after the other, and the
    number of values of each. Words are told apart by their 64-bit hashes.
    """

    def __init__(self, compute: Callable[[Words, np.ndarray], tuple[np.ndarray, np.ndarray]]):
        self.compute = compute
        self.clear()

    def clear(self) -> None:
        self.rows: dict[int, int] = {}
        self.values, self.start, self.length = None, np.empty(0, np.int64), np.empty(0, np.int64)

    def look_up(self, words: Words) -> np.ndarray:
        """The row of each word's values in `start` and `length`."""
        if len(self.rows) > REMEMBERED:
            self.clear()
        distinct, example, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        rows = np.fromiter((self.rows.get(k, -1) for k in keys), np.int64, len(keys))
        new = np.flatnonzero(rows < 0)
        if len(new) or self.values is None:
            values, length = self.compute(words, example[new])
            rows[new] = len(self.start) + np.arange(len(new))
            self.rows.update(zip((keys[k] for k in new.tolist()), rows[new].tolist(), strict=True))
            begin = (0 if self.values is None else len(self.values)) + np.cumsum(length) - length
            self.values = values if self.values is None else np.concatenate([self.values, values])
            self.start, self.length = np.append(self.start, begin), np.append(self.length, length)
        return rows[inverse]

    def values_of(self, words: Words) -> np.ndarray:
        """One row of values per word, where every word has the same number of them."""
        rows = self.look_up(words)
        return self.values.reshape(len(self.start), -1)[rows] if len(rows) else np.empty((0, 2))

    def sequences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The values of all words in order, and the number of values of each text."""
        rows = self.look_up(words)
        length = self.length[rows]
        ends = np.cumsum(length)
        shift = self.start[rows] - (ends - length)
        total = int(ends[-1]) if len(ends) else 0
        return self.values[np.repeat(shift, length) + np.arange(total)], np.diff(np.append(0, ends)[words.first])


def texts_of(words: Words, which: np.ndarray) -> list[str]:
    """The chosen words as strings."""
    data = words.data.tobytes()
    return [data[low:high].decode() for low, high in zip(words.start[which].tolist(), words.end[which].tolist(), strict=True)]

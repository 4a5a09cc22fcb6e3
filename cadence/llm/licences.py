"""Licence scan: matching statistics against a suffix automaton of licence texts."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cadence.llm.licence_texts import NOTICES, PHRASES
from cadence.llm.words import WORD_CHARACTERS, find_words, slices, window_hashes

#: Shortest match in words that counts towards a notice.
LEAST_MATCH = 4
#: Most words between two matches of one chain.
GAP = 8
#: Share of a notice that a chain must cover.
LEAST_COVER = 0.6

FOUND = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    "spans array<struct<label: string, start: long, stop: long, covered: double>>"
)


class LicenceAutomaton:
    """Generalised suffix automaton over the words of phrases and notices.

    Every path from the root spells a part of some text. Walking a document's words through it gives,
    at each word, the longest part of any text that ends there.
    """

    def __init__(self, phrases: dict[str, str], notices: dict[str, str]):
        self.names = [*phrases.values(), *notices]
        self.n_phrases = len(phrases)
        words = find_words(pa.array([*phrases, *notices.values()], pa.string()), WORD_CHARACTERS, lower=True)
        self.texts = [words.hashes[low:high].tolist() for low, high in zip(words.first[:-1], words.first[1:], strict=True)]
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]  # (text, word after the last) of all occurrences
        for number, text in enumerate(self.texts):
            last = 0
            for place, word in enumerate(text, 1):
                last = self._extend(last, word)
                self.ends[last].add((number, place))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]
        self.ends[0] = set()
        pairs = [window_hashes(np.array(t, np.uint64), 2) for t in self.texts]
        self.pairs = np.unique(np.concatenate(pairs))
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.pairs & np.uint64(0xFFFF)] = True
        # Phrases that are an ending of each state's strings, and the matched length that each needs.
        self.phrases = [{(len(self.texts[t]), t) for t, place in ends if t < self.n_phrases and place == len(self.texts[t]) <= most} for ends, most in zip(self.ends, self.length, strict=True)]
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.phrases[state] |= self.phrases[self.link[state]]

    def _state(self, length: int, link: int, copy_of: int | None = None) -> int:
        self.next.append({} if copy_of is None else dict(self.next[copy_of]))
        self.ends.append(set())
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int) -> int:
        """The state for `at`'s longest string and `word`, taken apart from longer strings if needed."""
        old = self.next[at][word]
        if self.length[old] == self.length[at] + 1:
            return old
        new = self._state(self.length[at] + 1, self.link[old], old)
        self.link[old] = new
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = new
            at = self.link[at]
        return new

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def matches(self, words: list[int], offset: int) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Phrases as (start, text), and matches that no further word extends as
        (text, place in it, start, length), for a stretch of words that begins at `offset`."""
        state = length = 0
        phrases, parts = [], []
        for place, word in enumerate([*words, None], offset):
            if word not in self.next[state] and length >= LEAST_MATCH:
                parts += [(t, end - length, place - length, length) for t, end in self.ends[state] if t >= self.n_phrases and end >= length]
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
                phrases += [(place + 1 - need, t) for need, t in self.phrases[state] if need <= length]
        return phrases, parts

    def chains(self, parts: list[tuple[int, int, int, int]]) -> list[tuple[str, int, int, float]]:
        """(label, start, stop, covered share) of notices covered by matches in the same order in both texts."""
        found = []
        for text in sorted({p[0] for p in parts}):
            own = sorted((start, at, length) for t, at, start, length in parts if t == text)
            chain: list[list[int]] = []  # start, stop in the document; stop in the notice; words covered
            for start, at, length in own:
                fits = [c for c in chain if start - c[1] <= GAP and at + length > c[2] and start + length > c[1]]
                if fits:
                    best = max(fits, key=lambda c: c[3])
                    new = min(length, at + length - best[2], start + length - best[1])
                    best[1], best[2], best[3] = start + length, at + length, best[3] + new
                else:
                    chain.append([start, start + length, at + length, length])
            found += [(self.names[text], c[0], c[1], min(1.0, c[3] / len(self.texts[text]))) for c in chain]
        return [f for f in found if f[3] >= LEAST_COVER]


def _scan(batches: Iterator[pa.RecordBatch], phrases: dict[str, str], notices: dict[str, str]) -> Iterator[pa.RecordBatch]:
    automaton = LicenceAutomaton(phrases, notices)
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"), WORD_CHARACTERS, lower=True)
            pairs = window_hashes(words.hashes, 2)
            maybe = np.flatnonzero(automaton.seen[pairs & np.uint64(0xFFFF)])
            known = maybe[np.isin(pairs[maybe], automaton.pairs)]  # any match is a run of known word pairs
            text = words.text_of_word
            known = known[text[known] == text[known + 1]]
            rows = {}
            cuts = np.flatnonzero((np.diff(known) > 1) | (np.diff(text[known]) > 0)) + 1
            for run in np.split(known, cuts) if len(known) else []:
                row = int(text[run[0]])
                got = automaton.matches(words.hashes[run[0] : run[-1] + 2].tolist(), int(run[0] - words.first[row]))
                kept = rows.setdefault(row, ([], []))
                kept[0].extend(got[0])
                kept[1].extend(got[1])
            out = []
            for row, (doc_id, n_words) in enumerate(zip(part.column("doc_id").to_pylist(), words.counts.tolist(), strict=True)):
                named, parts = rows.get(row, ((), ()))
                spans = automaton.chains(parts) if parts else []
                starts = [start for start, _ in named]
                base = {automaton.names[t] for _, t in named}
                out.append(
                    {
                        "doc_id": doc_id,
                        "n_words": n_words,
                        "n_base": len(named),
                        "first_word": min(starts, default=None),
                        "last_word": max(starts, default=None),
                        "base_labels": ",".join(sorted(base)),
                        "labels": ",".join(sorted(base | {s[0] for s in spans})),
                        "score": 1.0 if named else max((s[3] for s in spans), default=0.0),
                        "spans": [dict(zip(("label", "start", "stop", "covered"), s, strict=True)) for s in spans],
                    }
                )
            yield pa.RecordBatch.from_pylist(out, schema=_SCHEMA)


_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
        ("spans", pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64()), ("covered", pa.float64())]))),
    ]
)


def scan_licences(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Find licence phrases and notices in every text.

    Takes `doc_id` and `text`. `phrases` maps a phrase to its label, `notices` a label to its text;
    words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. Returns for
    each row `n_words`; `n_base`, the places where a phrase stands, with the smallest and largest
    start as `first_word` and `last_word` (else null) and their `base_labels`; `labels`, those and
    the labels of the notices found; `spans`, where the notices stand and which share of each is
    covered; and `score`, 1 for a phrase, else the largest share. Null and empty texts find nothing.

    A notice is found through matches of at least LEAST_MATCH words that follow each other in the
    same order, so a reworded or cut notice still counts while LEAST_COVER of it is there.
    """
    frame = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return frame.mapInArrow(partial(_scan, phrases=phrases, notices=notices), FOUND)

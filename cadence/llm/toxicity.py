"""Toxicity: a weighted finite-state grammar of insults and threats, and of the clause around them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cadence.llm.memo import WordMemo, texts_of
from cadence.llm.shared import saved
from cadence.llm.words import WORD_CHARACTERS, Words, find_words, slices, window_hashes

#: Labelled documents of each class that the grammar's weights are fitted on, about.
FIT_DOCUMENTS = 20_000
#: Characters of the shortest word stem that can be learned.
SHORTEST_STEM = 4
#: Words before and after an insult or threat that the grammar reads.
BEFORE, AFTER = 6, 3

#: Words of the grammar in English, German, French and Spanish. Insults are known by their stems.
INSULTS = "idiot moron stupid scum worthless pathetic loser imbecil imbécil dumm trottel arschloch connard stupide débile estúpid tonto basura"
THREATS = "kill murder hurt stab shoot strangle töten umbringen verprügeln tuer frapper égorger matar golpear apuñalar"
TARGETS = "you your yourself u he she they them his her their du dich dir dein ihr euch sie tu te toi ton vous votre tú ti usted vosotros ellos"
NEGATIONS = "not no never isn aren don nobody nicht kein keine nie niemals ne pas jamais aucun nunca ningún jamás"
REPORTS = "said says say called quoted claimed wrote sagte sagt nannte schrieb zitiert dit disait appelé écrit dijo dice llamó escribió citó"
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, HIT = range(7)
#: Added to a word's symbol when a sentence or text ends before the word.
BREAK = 7
#: Log odds of an insult's stem before anything is learned.
GIVEN = 3.0

SENTENCE_ENDS = np.zeros(256, bool)
SENTENCE_ENDS[list(b".!?;\n")] = True


@dataclass(frozen=True)
class Transducer:
    """Reads the symbols around a hit and ends in a state whose output says what it found."""

    moves: np.ndarray  #: next state, by state and symbol
    outputs: np.ndarray  #: by state, one column per property

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """The outputs for each row of symbols."""
        state = np.zeros(len(symbols), np.int64)
        for column in symbols.T:
            state = self.moves[state, column]
        return self.outputs[state]


def _build(start: object, move: Callable[[object, int], object], output: Callable[[object], tuple[int, ...]]) -> Transducer:
    """Number all states that can be reached."""
    states, moves = {start: 0}, []
    for state in (queue := [start]):
        row = []
        for symbol in range(2 * BREAK):
            after = move(state, symbol)
            if after not in states:
                states[after] = len(states)
                queue.append(after)
            row.append(states[after])
        moves.append(row)
    return Transducer(np.array(moves), np.array([output(s) for s in states]))


def near(wanted: int, before: int, after: int) -> Transducer:
    """Tells whether `wanted` stands within so many words of the hit, in the same sentence."""

    def move(state: tuple[str, int], symbol: int) -> tuple[str, int]:
        phase, left = state
        if phase == "done":
            return state
        if symbol >= BREAK:
            symbol, left = symbol - BREAK, 0
            if phase == "after":
                return "done", 0
        if symbol == HIT:
            return ("done", 1) if left else ("after", after)
        if phase == "after":
            return ("done", 1) if symbol == wanted and left else ("after", max(left - 1, 0))
        return "before", before if symbol == wanted else max(left - 1, 0)

    return _build(("before", 0), move, lambda s: (int(s == ("done", 1)),))


def compose(*parts: Transducer) -> Transducer:
    """One transducer that gives the outputs of all parts."""
    return _build(
        (0,) * len(parts),
        lambda state, symbol: tuple(int(p.moves[s, symbol]) for p, s in zip(parts, state, strict=True)),
        lambda state: tuple(int(x) for p, s in zip(parts, state, strict=True) for x in p.outputs[s]),
    )


#: Is the hit aimed at someone, negated, or reported speech?
CLAUSE = compose(near(TARGET, 5, 3), near(NEGATION, 3, 0), near(REPORT, 6, 0))
#: Kinds of clauses: (threat, aimed, negated, reported), and what each weighs before it is learned.
KINDS = list(product((0, 1), repeat=4))
GIVEN_WEIGHTS = np.array([(1.5 + 0.5 * aimed) * (0.3 if negated or reported else 1) for _, aimed, negated, reported in KINDS])


def _prefixes(word: str) -> list[str]:
    """The word's stems, longest first; a full stop ends the whole word."""
    return [word + ".", *(word[:n] for n in range(len(word), SHORTEST_STEM - 1, -1))]


@dataclass
class ToxicityGrammar:
    """Insult stems with their log odds, and the weight of each kind of clause."""

    stems: dict[str, float]
    weights: np.ndarray
    bias: float = -3.0

    def memo(self) -> WordMemo:
        """Per word: its symbol, and its log odds as an insult or threat."""
        symbols = {w: k for k, words in ((REPORT, REPORTS), (NEGATION, NEGATIONS), (TARGET, TARGETS), (THREAT, THREATS)) for w in words.split()}

        def compute(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            values = []
            for word in texts_of(words, which):
                word = word.lower()
                odds = next((self.stems[p] for p in _prefixes(word) if p in self.stems), None)
                symbol = symbols.get(word, OTHER) if odds is None else INSULT
                values += [symbol, odds or GIVEN * (symbol == THREAT)]
            return np.array(values, np.float64), np.full(len(which), 2)

        return WordMemo(compute)

    def score(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(found @ self.weights + self.bias, -500, 500)))


def _clauses(texts: pa.Array, memo: WordMemo) -> tuple[np.ndarray, np.ndarray]:
    """By text and kind of clause: the log odds of its hits, summed and damped; and the hits of each text."""
    words = find_words(texts, WORD_CHARACTERS, lower=True)
    values = memo.values_of(words)
    symbol = values[:, 0].astype(np.int64)
    text, count = words.text_of_word, len(symbol)
    hit = np.flatnonzero((symbol == INSULT) | (symbol == THREAT))
    ends = np.append(0, np.cumsum(SENTENCE_ENDS[words.data]))
    breaks = np.ones(count + 1, bool)
    breaks[1:-1] = (ends[words.start[1:]] > ends[words.end[:-1]]) | (text[1:] != text[:-1])
    at = hit[:, None] + np.arange(-BEFORE, AFTER + 1)
    inside = np.clip(at, 0, max(count - 1, 0))
    around = np.where((at >= 0) & (at < count), symbol[inside] if count else 0, OTHER)
    around[:, BEFORE] = HIT
    around += BREAK * breaks[np.clip(at, 0, count)]
    aimed, negated, reported = CLAUSE.run(around).T
    kind = 8 * (symbol[hit] == THREAT) + 4 * aimed + 2 * negated + reported
    sums = np.bincount(text[hit] * len(KINDS) + kind, values[hit, 1], len(texts) * len(KINDS))
    return np.log1p(np.maximum(sums, 0)).reshape(len(texts), len(KINDS)), np.bincount(text[hit], minlength=len(texts))


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest hash of three words in a row, which near copies mostly share."""
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"), WORD_CHARACTERS, lower=True)
            hashes = np.append(window_hashes(words.hashes, 3), np.zeros(3, np.uint64))
            filled = np.flatnonzero(words.counts > 2)
            family = np.zeros(part.num_rows, np.uint64)
            if len(filled):
                edges = np.column_stack([words.first[filled], words.first[filled + 1] - 2]).ravel()
                family[filled] = np.minimum.reduceat(hashes, edges)[::2]
            yield part.append_column("family", pa.array(family.view(np.int64)))


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean texts each stem occurs."""
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"), WORD_CHARACTERS, lower=True)
            toxic = part.column("toxic").to_numpy()
            _, example, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
            number: defaultdict[str, int] = defaultdict(lambda: len(number))
            stems = [[number[p] for p in _prefixes(w.lower())] for w in texts_of(words, example)]
            size = np.array([len(s) for s in stems], np.int64)
            flat, first = np.array([x for s in stems for x in s], np.int64), np.cumsum(size) - size
            pairs = np.unique(words.text_of_word * len(stems) + inverse)
            text, word = np.divmod(pairs, max(len(stems), 1))
            own = np.repeat(first[word] - np.cumsum(size[word]) + size[word], size[word]) + np.arange(size[word].sum())
            pairs = np.unique(np.repeat(text, size[word]) * len(number) + flat[own])
            text, stem = np.divmod(pairs, max(len(number), 1))
            counts = [np.bincount(stem[toxic[text] == k], minlength=len(number)) for k in (0, 1)]
            yield pa.RecordBatch.from_pydict({"stem": pa.array(list(number), pa.string()), "clean": pa.array(counts[0]), "toxic": pa.array(counts[1])})


def _learned_stems(texts: DataFrame, rates: dict[int, float]) -> dict[str, float]:
    """Stems that toxic texts have more often than chance gives any of the stems tested, and that make a text more
    likely toxic than not. A longer stem is listed only where it says more than a shorter one."""
    stems = saved(texts.mapInArrow(_count_stems, "stem string, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "stems")
    tested, sizes = stems.count(), {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    share = sizes.get(1, 0) / max(sum(sizes.values()), 1)
    if not 0 < share < 1:
        return {}
    rate, n = F.col("toxic") / (F.col("toxic") + F.col("clean")), F.col("toxic") + F.col("clean")
    evidence = n * (rate * F.log(rate / share) + F.when(rate < 1, (1 - rate) * F.log((1 - rate) / (1 - share))).otherwise(0))
    odds = F.log((F.col("toxic") + 0.5) / rates[1]) - F.log((F.col("clean") + 0.5) / rates[0])
    sure = stems.where((rate > share) & (evidence > float(np.log(tested)))).select("stem", odds.alias("odds")).where("odds > 0")
    kept: dict[str, float] = {}
    for stem, value in sorted(map(tuple, sure.collect()), key=lambda r: (len(r[0]), r[0])):
        if all(kept.get(stem[:n], 0) < value for n in range(SHORTEST_STEM, len(stem))):
            kept[stem] = value
    return kept


def _features(batches: Iterator[pa.RecordBatch], grammar: ToxicityGrammar) -> Iterator[pa.RecordBatch]:
    """How many texts of each class have the same clauses."""
    memo = grammar.memo()
    for batch in batches:
        for part in slices(batch):
            found = pd.DataFrame(_clauses(part.column("text"), memo)[0].round(1)).assign(toxic=part.column("toxic").to_numpy())
            found = found.value_counts().reset_index(name="n")
            values = found[list(range(len(KINDS)))].to_numpy()
            yield pa.RecordBatch.from_pydict({"found": pa.array(list(values)), "toxic": pa.array(found["toxic"]), "n": pa.array(found["n"])})


def _fit_weights(x: np.ndarray, y: np.ndarray, n: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, drawn towards the prior weights."""
    weights = prior.copy()
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -500, 500)))
        slope = x.T @ (n * (chance - y)) + (weights - prior)
        step = np.linalg.solve((x * (n * chance * (1 - chance))[:, None]).T @ x + np.eye(len(prior)), slope)
        weights -= step * min(1, 2 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = FIT_DOCUMENTS) -> ToxicityGrammar:
    """Learn insult stems and clause weights from `text` and the 0 or 1 in `toxic`, joined by `doc_id`.

    About `per_class` documents of each class are drawn by a hash of their id (all where there are
    fewer); rows with a null id, text or label, or another label, are not used. A document labelled
    several times is toxic if any label says so. Of near copies one counts. Without labels of both
    classes the grammar keeps the insults and weights that it starts with.
    """
    labels = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("long").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    grammar = ToxicityGrammar(dict.fromkeys(INSULTS.split(), GIVEN), GIVEN_WEIGHTS)
    if len(sizes) < 2:
        return grammar
    rates = {k: min(per_class / n, 1) for k, n in sizes.items()}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(1_000_003)) / 1_000_003
    drawn = labels.where(draw < F.when(F.col("toxic") == 1, rates[1]).otherwise(rates[0]))  # a bounded sample, so small enough to broadcast
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text IS NOT NULL")
    texts = texts.join(F.broadcast(drawn), "doc_id").mapInArrow(_families, "doc_id long, text string, toxic long, family long")
    one = texts.groupBy("family", "toxic", F.when(F.col("family") == 0, F.col("doc_id")).alias("short")).agg(F.min(F.struct("doc_id", "text")).alias("first"))
    texts = saved(one.select("toxic", "first.text"), "toxicity-sample")
    learned = _learned_stems(texts, rates)
    grammar.stems = {s: v for s, v in grammar.stems.items() if not learned.keys() & set(_prefixes(s))} | learned
    found = texts.mapInArrow(partial(_features, grammar=grammar), "found array<double>, toxic long, n long").groupBy("found", "toxic").agg(F.sum("n").alias("n")).toPandas()
    if found["toxic"].nunique() < 2:
        return grammar
    x = np.column_stack([np.array(found["found"].tolist()), np.ones(len(found))])
    n = found["n"].to_numpy() / found["toxic"].map(rates).to_numpy()
    weights = _fit_weights(x, found["toxic"].to_numpy(), n, np.append(grammar.weights, grammar.bias))
    grammar.weights, grammar.bias = weights[:-1], float(weights[-1])
    return grammar


def _score(batches: Iterator[pa.RecordBatch], grammar: ToxicityGrammar) -> Iterator[pa.RecordBatch]:
    memo = grammar.memo()
    for batch in batches:
        for part in slices(batch):
            found, clauses = _clauses(part.column("text"), memo)
            score = grammar.score(found)
            yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), "score": pa.array(score), "predicted": pa.array((score >= 0.5).astype(np.int32)), "n_clauses": pa.array(clauses)})


def score_toxicity(documents: DataFrame, grammar: ToxicityGrammar) -> DataFrame:
    """Score every text by its insulting and threatening clauses.

    Takes `doc_id` and `text` only. Each insult or threat is read with its clause: aimed at someone,
    negated ("not stupid") or reported ("she said ..."). Returns for each row `doc_id`, `score` (0 to
    1; a null or empty text has that of a text without such clauses), `predicted` (1 from 0.5 on) and
    `n_clauses`. Texts are scored whole.
    """
    frame = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return frame.mapInArrow(partial(_score, grammar=grammar), "doc_id long, score double, predicted int, n_clauses long")

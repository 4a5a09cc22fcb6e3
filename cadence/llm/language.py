"""Language identification with interpolated Kneser-Ney character models."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cadence.llm.memo import WordMemo, texts_of
from cadence.llm.shared import saved
from cadence.llm.words import LETTERS, Words, find_words, mix, slices

#: Characters of the longest n-gram; four codes of 16 bits fill one key.
ORDER = 4
#: Labelled documents per language that the models are fitted on, about.
FIT_DOCUMENTS = 3000
#: Spreads that a text may lie beyond its language's median before it is rejected, and the least spread.
REACH, LEAST_SPREAD = 10, 0.1
#: Characters from which on a text's entropy no longer gets steadier.
STEADY = 200
#: Bytes of text worked on at once; every word of them takes a row of scores of all models.
SCORED_BYTES = 256 << 10


def character_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For each character of each word, and for its end, the ORDER characters up to it, packed into
    64 bits; and the number of these in each word. Line feeds stand before and after a word."""
    edge = "\n" * (ORDER - 1)
    text = (edge + edge.join(words) + edge).lower()
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 0xFFFF).astype(np.uint64)
    grams = codes[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        grams |= codes[ORDER - 1 - back : len(codes) - back] << np.uint64(16 * back)
    grams = grams[grams & np.uint64(0xFFFF_FFFF) != 0x000A_000A]  # a line feed after another ends no word
    return grams, np.diff(np.append(np.flatnonzero((grams >> np.uint64(16)) & np.uint64(0xFFFF) == 10), len(grams)))


@dataclass
class LanguageModels:
    """One interpolated Kneser-Ney model per language, over shared sorted arrays of n-gram keys."""

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]  #: by n-gram length: keys, log probabilities by language
    contexts: list[tuple[np.ndarray, np.ndarray]]  #: by n-gram length: keys, log back-off weights by language
    unseen: np.ndarray  #: log probability of a character that no language has
    judges: tuple[LanguageModels, ...] = ()  #: for each half of the texts, models fitted on the other half only
    typical: np.ndarray | None = None  #: by language: median entropy of labelled texts under their judges
    limits: np.ndarray | None = None  #: by language: accepted distance

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModels:
        """Fit on the columns lang, gram (packed) and n."""
        languages = sorted(counts["lang"].unique())
        full = 2**64 - 1
        grams, contexts = [], []
        tables = []  # by length from 1: for each language, its n-grams and their counts
        for own in (counts[counts["lang"] == name] for name in languages):
            types, count = own["gram"].to_numpy(np.int64).view(np.uint64), own["n"].to_numpy(np.float64)
            levels = [(types, count)]
            for length in range(ORDER - 1, 0, -1):  # shorter n-grams count the characters they follow
                types, count = np.unique(levels[0][0] & np.uint64(full >> (64 - 16 * length)), return_counts=True)
                levels.insert(0, (types, count.astype(np.float64)))
            tables.append(levels)
        alphabet = len(np.unique(np.concatenate([levels[0][0] for levels in tables]))) + 1
        lower_types, lower = np.zeros(1, np.uint64), np.full((1, len(languages)), 1 / alphabet)
        unseen = np.zeros(len(languages))
        for length in range(1, ORDER + 1):
            every = np.unique(np.concatenate([levels[length - 1][0] for levels in tables]))
            around = np.unique(every >> np.uint64(16))
            chance = np.zeros((len(every), len(languages)))
            weight = np.ones((len(around), len(languages)))
            for k, levels in enumerate(tables):
                types, count = levels[length - 1]
                once, twice = (count == 1).sum(), (count == 2).sum()
                discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
                place, context = np.searchsorted(every, types), np.searchsorted(around, types >> np.uint64(16))
                total = np.bincount(context, count, len(around))
                has = total > 0
                weight[has, k] = discount * np.bincount(context, minlength=len(around))[has] / total[has]
                chance[place, k] = (count - discount) / total[context]
            suffix = np.searchsorted(lower_types, every & np.uint64(full >> (64 - 16 * (length - 1))) if length > 1 else np.zeros(len(every), np.uint64))
            chance += weight[np.searchsorted(around, every >> np.uint64(16))] * lower[suffix]
            if length == 1:
                unseen = np.log(weight[0] / alphabet)
            for store, types, values in ((grams, every, chance), (contexts, around, weight)):
                order = np.argsort(mix(types))
                store.append((mix(types)[order], np.log(values[order])))
            lower_types, lower = every, chance
        return cls(languages, grams, contexts, unseen)

    def score(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each n-gram's last character, by language: that of the longest known
        n-gram, after the back-off weights of the contexts passed on the way."""
        out = np.zeros((len(grams), len(self.languages)))
        left = np.arange(len(grams))
        for length in range(ORDER, 0, -1):
            own = grams[left] & np.uint64((2**64 - 1) >> (64 - 16 * length))
            keys, values = self.grams[length - 1]
            found, at = _find(keys, mix(own))
            out[left[found]] += values[at[found]]
            left, own = left[~found], own[~found]
            if length > 1:
                keys, values = self.contexts[length - 1]
                found, at = _find(keys, mix(own >> np.uint64(16)))
                out[left[found]] += values[at[found]]
        out[left] += self.unseen
        return out

    def memo(self) -> WordMemo:
        """Per word: log probability by language, of these models and then of each judge; characters
        scored; and whether it has a letter."""
        every = (self, *self.judges)

        def compute(words: Words, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            texts = texts_of(words, which)
            width = len(every) * len(self.languages) + 2
            if not texts:
                return np.empty(0), np.empty(0, np.int64)
            grams, size = character_grams(texts)
            sums = np.add.reduceat(np.hstack([m.score(grams) for m in every]), np.cumsum(size) - size)
            letters = [any(c.isalpha() for c in t) for t in texts]
            return np.column_stack([sums, size, letters]).ravel(), np.full(len(texts), width)

        return WordMemo(compute)

    def distance(self, entropy: np.ndarray, size: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How far each text's entropy lies above the median of its language, as a share of that;
        less for short texts, whose entropy varies more."""
        return (entropy / self.typical[language] - 1) * np.sqrt(np.minimum(size, STEADY) / STEADY)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at


def _halves(words: Words) -> np.ndarray:
    """0 or 1 for each text, by its words in any order: copies of a text are in the same half."""
    sums = np.append(np.uint64(0), np.cumsum(words.hashes, dtype=np.uint64))
    return (mix(sums[words.first[1:]] - sums[words.first[:-1]]) >> np.uint64(63)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"), LETTERS, lower=True)
            if not len(words.start):
                continue
            grams, size = character_grams(texts_of(words, np.arange(len(words.start))))
            languages = part.column("lang").to_pandas().astype("category")
            of = np.repeat(languages.cat.codes.to_numpy()[words.text_of_word], size)
            half = np.repeat(_halves(words)[words.text_of_word], size)
            table = pd.DataFrame({"lang": of, "half": half, "gram": grams.view(np.int64)}).value_counts().reset_index(name="n")
            table["lang"] = languages.cat.categories.to_numpy()[table["lang"]]
            yield pa.RecordBatch.from_pandas(table, preserve_index=False)


def _entropies(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the batches; for each text its entropy by language, the same under its judge, the
    characters scored, and whether it has a letter."""
    memo, n = models.memo(), len(models.languages)
    width = (1 + len(models.judges)) * n + 2
    for batch in batches:
        for part in slices(batch, size=SCORED_BYTES):
            words = find_words(part.column("text"), LETTERS, lower=True)
            rows = memo.look_up(words)
            sums = np.zeros((len(rows) + 1, width))
            if len(rows):
                np.cumsum(memo.values.reshape(-1, width)[rows], axis=0, out=sums[1:])
            total = sums[words.first[1:]] - sums[words.first[:-1]]
            size = total[:, -2].astype(np.int64)
            entropy = -total[:, :-2].reshape(len(total), 1 + len(models.judges), n) / np.maximum(size, 1)[:, None, None]
            yield part, entropy[:, 0], entropy[np.arange(len(total)), 1 + _halves(words)], size, total[:, -1] > 0


def _judged(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    """Place of each labelled text's language, and the text's entropy in it under its judge."""
    for part, _, judged, size, letters in _entropies(batches, models):
        language = pd.Index(models.languages).get_indexer(part.column("lang").to_pandas())
        found = pa.RecordBatch.from_pydict({"language": pa.array(language.astype(np.int64)), "entropy": pa.array(judged[np.arange(len(judged)), language]), "n_scored": pa.array(size)})
        yield found.filter(pa.array(letters & (language >= 0)))


def _predictions(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[tuple[pa.RecordBatch, dict[str, pa.Array]]]:
    """Slices of the batches, each with its texts' languages."""
    for part, entropy, judged, size, letters in _entropies(batches, models):
        every = np.arange(len(entropy))
        best, nearest = entropy.argmin(axis=1), judged.argmin(axis=1)
        least = entropy[every, best]
        odds = np.exp(-np.minimum((entropy - least[:, None]) * np.clip(size, 1, 50)[:, None], 700)).sum(axis=1)
        distance = models.distance(judged[every, nearest], size, nearest)
        yield part, {
            "lang_pred": pa.array(np.where(letters, np.array(models.languages, object)[best], "und"), pa.string()),
            "score": pa.array(np.where(letters, 1 / odds, 0.0)),
            "entropy": pa.array(np.where(letters, least, np.nan)),
            "n_scored": pa.array(size),
            "accepted": pa.array(letters & (distance <= models.limits[nearest])),
        }


def _predict(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    for part, found in _predictions(batches, models):
        yield pa.RecordBatch.from_pydict({"doc_id": part.column("doc_id"), **found})


def _keep_accepted(batches: Iterator[pa.RecordBatch], models: LanguageModels) -> Iterator[pa.RecordBatch]:
    for part, found in _predictions(batches, models):
        yield part.filter(found["accepted"])


PREDICTED = "doc_id long, lang_pred string, score double, entropy double, n_scored long, accepted boolean"


def fit_languages(labelled: DataFrame, per_language: int = FIT_DOCUMENTS) -> LanguageModels:
    """Fit models on `doc_id`, `text` and `lang`, with about `per_language` documents of each
    language, drawn by a hash of the id (all of them where there are fewer). Without any labelled
    text the models have no language, and judge nothing.

    Their n-gram counts are summed on the cluster; the caller gets one row per language and n-gram
    of that bounded sample.

    Models give any text that they were fitted on a low entropy, junk too. So the texts are dealt
    over two halves by their words, and whether a text is accepted is judged by models of the other
    half. The labelled texts' entropies under their judges set the limit of each language: REACH
    times their median absolute deviation above their median, which a minority of junk hardly moves.
    A language whose texts are all in one half is judged by models of that half.
    """
    labelled = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("lang IS NOT NULL")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    # The sizes are one row per language, of which the caller holds a whole model; so the texts are drawn in their scan.
    drawn = labelled.join(F.broadcast(sizes), "lang").where(F.expr(f"text IS NOT NULL AND pmod(xxhash64(doc_id, 'fit'), 1000003) < {per_language} * 1000003D / size"))
    sample = saved(drawn.select("text", "lang"), "language-sample")
    counts = sample.mapInArrow(_count_grams, "lang string, half long, gram long, n long").groupBy("lang", "half", "gram").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return LanguageModels([], [], [], np.empty(0))
    models = LanguageModels.fit(counts.groupby(["lang", "gram"], as_index=False)["n"].sum())
    alone = counts.groupby("lang")["half"].transform("nunique") == 1
    models.judges = tuple(LanguageModels.fit(counts[(counts["half"] != half) | alone]) for half in (0, 1))
    judged = sample.mapInArrow(partial(_judged, models=models), "language long, entropy double, n_scored long").toPandas()
    models.typical = judged.groupby("language")["entropy"].median().reindex(range(len(models.languages))).to_numpy()
    judged["distance"] = np.abs(models.distance(judged["entropy"].to_numpy(), judged["n_scored"].to_numpy(), judged["language"].to_numpy()))
    spread = 1.4826 * judged.groupby("language")["distance"].median().reindex(range(len(models.languages))).to_numpy()
    models.limits = REACH * np.maximum(spread, LEAST_SPREAD)
    return models


def predict_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """The language of every text: the model with the lowest cross-entropy per character.

    Takes `doc_id` and `text` only. Returns for each row `doc_id`, `lang_pred` (`und` for a null
    text or one without any letter), `score` (the share of the chosen language in the likelihoods of
    at most 50 typical characters, 0 for `und`), `entropy` (nats per character), `n_scored` and
    `accepted` (false for `und` and for texts unlike any fitted language). Models without a language
    give `und` for every row.
    """
    frame = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if not models.languages:
        nothing = [F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(float("nan")).alias("entropy"), F.lit(0).cast("long").alias("n_scored"), F.lit(False).alias("accepted")]
        return frame.select("doc_id", *nothing)
    return frame.mapInArrow(partial(_predict, models=models), PREDICTED)


def keep_recognised(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows whose text is accepted as one of the fitted languages, with all their columns; all
    rows if the models have no language."""
    if not models.languages:
        return documents
    return documents.mapInArrow(partial(_keep_accepted, models=models), documents.schema)

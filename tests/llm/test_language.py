import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from cadence.llm.language import ORDER, LanguageModels, character_grams, fit_languages, keep_recognised, predict_languages

SAMPLES = {
    "en": "the quick brown fox jumps over the lazy dog while the children are playing in the garden with their friends and nobody knows where the weather comes from",
    "de": "der schnelle braune fuchs springt über den faulen hund während die kinder im garten mit ihren freunden spielen und niemand weiß woher das wetter kommt",
    "es": "el rápido zorro marrón salta sobre el perro perezoso mientras los niños juegan en el jardín con sus amigos y nadie sabe de dónde viene el tiempo",
}


def by_hand(words, word, alphabet):
    """Textbook recursion for one language."""
    pad = lambda w: ["\n"] * (ORDER - 1) + list(w) + ["\n"]
    top = Counter(tuple(p[k : k + ORDER]) for p in map(pad, words) for k in range(len(p) - ORDER + 1))
    levels = {ORDER: top}
    for n in range(ORDER - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])
    totals = {n: defaultdict(lambda: [0, 0]) for n in levels}
    for n, grams in levels.items():
        for g, c in grams.items():
            totals[n][g[:-1]][0] += c
            totals[n][g[:-1]][1] += 1

    def chance(gram):
        if not gram:
            return 1 / alphabet
        counts, (total, kinds) = levels[len(gram)], totals[len(gram)].get(gram[:-1], (0, 0))
        if not total:
            return chance(gram[1:])
        ones, twos = (sum(c == k for c in counts.values()) for k in (1, 2))
        d = min(max(ones / max(ones + 2 * twos, 1), 0.1), 0.9)
        return max(counts.get(gram, 0) - d, 0) / total + d * kinds / total * chance(gram[1:])

    p = pad(word)
    return sum(math.log(chance(tuple(p[k : k + ORDER]))) for k in range(len(p) - ORDER + 1))


def test_probabilities_match_the_recursion():
    rows = []
    for lang, text in SAMPLES.items():
        grams, sizes = character_grams(text.split())
        assert sizes.tolist() == [len(w) + 1 for w in text.split()]
        rows += [(lang, g, n) for g, n in Counter(grams.view(np.int64).tolist()).items()]
    models = LanguageModels.fit(pd.DataFrame(rows, columns=["lang", "gram", "n"]))
    alphabet = len(set("".join(SAMPLES.values())) - {" "} | {"\n"}) + 1
    for word in ("the", "weiter", "zebra", "ñandú", "qqq", "中"):
        scores = models.score(character_grams([word])[0]).sum(axis=0)
        for name, score in zip(models.languages, scores, strict=True):
            assert score == pytest.approx(by_hand(SAMPLES[name].split(), word, alphabet))


def test_predictions(spark):
    rows = [(k, " ".join(text.split()[k % 9 : k % 9 + 12]), lang) for lang, text in SAMPLES.items() for k in range(30)]
    models = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    odd = [(1, "The children ARE playing in the Garden"), (2, "die kinder spielen"), (3, "los niños juegan " * 9000), (4, None), (5, ""), (6, "123 -- 4"), (7, "🙂🙂"), (None, "the dog"), (8, "zzqx jjkw xqzzv qqkxj vvxqz " * 5), (8, "the dog")]
    got = sorted(((r.doc_id or 0, r.lang_pred, r.accepted) for r in predict_languages(spark.createDataFrame(odd, "doc_id long, text string").selectExpr("*", "1 AS score"), models).collect()))
    assert got[:8] == [(0, "en", True), (1, "en", True), (2, "de", True), (3, "es", True), (4, "und", False), (5, "und", False), (6, "und", False), (7, "und", False)]
    assert [g[2] for g in got[8:]] == [True, False] or [g[2] for g in got[8:]] == [False, True]
    assert predict_languages(spark.createDataFrame([], "doc_id long, text string"), models).count() == 0


def test_without_labelled_texts(spark):
    for rows in ([], [(1, "text", None), (2, None, "en")], [(1, "12 !", "en")]):
        frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        models = fit_languages(frame)
        assert [r.lang_pred for r in predict_languages(frame, models).collect()] == ["und"] * len(rows)
        assert keep_recognised(frame, models).collect() == frame.collect()


def test_junk_among_the_labelled_texts_is_rejected(spark):
    rng = random.Random(4)
    rows = [(k, " ".join(rng.choices(text.split(), k=40)), lang) for lang, text in SAMPLES.items() for k in range(60)]
    # Letters at random, made up for the test and labelled like the prose; one text stands there twice.
    junk = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30)) for _ in range(12)]
    rows += [(1000 + k, text, "en") for k, text in enumerate([*junk, junk[0]])]
    rows += [(2000, "只有一个文本", "zh")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = [r.doc_id for r in keep_recognised(documents, fit_languages(documents)).collect()]
    assert sorted(kept) == sorted(r[0] for r in rows if not 1000 <= r[0] < 2000)

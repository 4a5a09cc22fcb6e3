import random
import re

from cadence.llm.licence_texts import NOTICES, PHRASES
from cadence.llm.licences import scan_licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_and_notices(spark, prose):
    rng = random.Random(4)
    pool = "gnu general public license apache cc by mit the software free MIT License. License, Apache-License CC-BY é".split()
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randrange(40))) for _ in range(300)]
    texts += [None, "", "!!", "gnu gnu general public license license cc by by cc by", "word " * 50_000 + "mit license"]
    notices = list(NOTICES.items())
    whole = [prose(k, 30) + text + prose(k + 9, 30) for k, (_, text) in enumerate(notices)]
    halves = [" ".join(text.split()[: len(text.split()) // 3]) for _, text in notices]
    edited = [" ".join("changed" if k % 17 == 9 else w for k, w in enumerate(text.split())) for _, text in notices]
    rows = list(enumerate(texts + whole + halves + edited))
    got = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS spans")).collect()}
    for i, text in rows:
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == by_hand(text), text
        assert 0 <= r.score <= 1 and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""}
    first = len(texts)
    for k, (label, _) in enumerate(notices):
        assert label in got[first + k].labels.split(",")
        (span,) = [s for s in got[first + k].spans if s.label == label]
        assert span.start in range(29, 31) and span.covered > 0.95
        assert label not in got[first + len(notices) + k].labels.split(",")
        assert label in got[first + 2 * len(notices) + k].labels.split(",")


def test_empty_table(spark):
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0

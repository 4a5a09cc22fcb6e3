import itertools
import random
import re

from cadence.llm import near_duplicates as module
from cadence.llm.near_duplicates import near_duplicates


def classes_by_hand(rows, n, percent=80):
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((top(a), top(b)))
            root[high] = low
    return {i: (len(sets[i]), top(i)) for i in sets}


def test_matches_all_pairs(spark, prose, monkeypatch):
    rng = random.Random(2)
    rows = []
    for i in range(260):
        words = prose(i % 40, 4 + (i % 40) ** 2 % 300, 3000).split()
        for _ in range(rng.randrange(0, 1 + len(words) // 12)):
            words[rng.randrange(len(words))] = rng.choice(["new", "Edit", f"e{rng.randrange(99)}"])
        rows.append((1000 - 3 * i, " ".join(words)))
    rows += [(i, "a b c d e f"[: rng.randrange(12)]) for i in range(2000, 2030)]
    rows += [(3000, None), (3001, ""), (3002, " \n"), (3003, "One"), (3004, "one "), (3005, "ÉTÉ"), (3006, "été"), (3007, "same " * 9000), (3008, "same " * 3)]
    for n, tile_texts in ((2, 1000), (5, 3)):
        monkeypatch.setattr(module, "TILE_TEXTS", tile_texts)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), n).collect()}
        assert got == classes_by_hand(rows, n)


def test_odd_rows(spark, prose):
    rows = [(None, prose(1, 50)), (4, prose(1, 50)), (4, prose(1, 50)), (7, prose(1, 50))]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS head", "2 AS key", "3 AS a")
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(frame).collect()), key=str)
    assert got == [(4, 4, True), (4, 4, True), (7, 4, False), (None, None, True)]
    assert near_duplicates(frame.limit(0)).count() == 0

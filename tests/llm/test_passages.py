import random
import re
from collections import Counter

from cadence.llm.passages import drop_repeated_passages, level_lengths


def by_hand(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_levels_double_up_to_the_window():
    assert level_lengths(13) == [6, 13]
    assert level_lengths(50, 6) == [6, 12, 25, 50]
    assert level_lengths(5, 7) == [5]


def test_matches_brute_force(spark, prose):
    rng = random.Random(5)
    passages = [prose(100 + k, 40) for k in range(6)]
    rows = []
    for i in range(300):
        parts = [prose(i, rng.randrange(0, 60), 5000)]
        for _ in range(rng.randrange(3)):
            p = rng.choice(passages).split()
            low = rng.randrange(30)
            parts += [" ".join(p[low : low + rng.randrange(8, 40)]), prose(900 + i, rng.randrange(5), 5000)]
        rows.append((i * 3 + 1, rng.choice([" ", "\n", "\t  "]).join(parts)))
    same = "é " + prose(7, 30)
    rows += [(2000, same), (2001, same), (2002, same.upper()), (2003, ""), (2004, None), (2005, "x" * 100_000), (2006, "a " * 5000), (2007, "a " * 40)]
    for window, shortest in ((13, 5), (13, 3), (26, 4)):
        got = {r.doc_id: (r.n_words, r.n_removed, " ".join(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), window, shortest).collect()}
        assert got == by_hand(rows, window)


def test_odd_rows(spark, prose):
    text = prose(1, 20)
    rows = [(None, text), (5, text), (5, text), (9, text + "\n")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS key", "2 AS places", "3 AS survivors")
    got = sorted(((r.doc_id, r.n_removed, r.text) for r in drop_repeated_passages(frame).collect()), key=str)
    assert got == [(5, 0, text), (5, 0, text), (9, 20, ""), (None, 0, text)]
    assert drop_repeated_passages(frame.limit(0)).count() == 0


def test_each_row_of_a_repeated_id_loses_its_own_copies_only(spark, prose):
    a, b, c = prose(1, 30), prose(2, 40), prose(3, 20)
    rows = [(1, a), (5, a), (5, b), (5, "short"), (7, f"{c} {a}"), (7, c), (9, b), (11, a), (11, b)]
    got = Counter((r.doc_id, r.n_words, r.n_removed) for r in drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == Counter([(1, 30, 0), (5, 30, 30), (5, 40, 0), (5, 1, 0), (7, 50, 30), (7, 20, 0), (9, 40, 40), (11, 30, 30), (11, 40, 40)])

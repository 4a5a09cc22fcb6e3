import random
import re
from collections import Counter

from cadence.llm.decontamination import RADIUS, find_leaks, near_fingerprints


def shingles(words):
    return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))


def by_hand(rows, items, least=0.8):
    found = set()
    for i, text in rows:
        w = re.findall(r"[^\W_]+", (text or "").lower())
        for j, item in items:
            b = re.findall(r"[^\W_]+", (item or "").lower())
            if len(b) < 5:
                continue
            for k in range(max(1, len(w) - len(b) + 1)):
                a = shingles(w[k : k + len(b)])
                if sum((a & shingles(b)).values()) >= least * sum((a | shingles(b)).values()) > 0:
                    found.add((i, j))
    return found


def test_finds_what_a_full_search_finds(spark, prose):
    items = [(j, prose(500 + j, 10 + 3 * j, 3000)) for j in range(20)] + [(90, None), (91, "too short"), (92, prose(500, 10, 3000)), (93, "the same words " * 6)]
    rows = []
    for i in range(60):
        words = items[i % 20][1].split()
        if i % 3 == 1:
            words[len(words) // 2] = "changed"
        if i % 3 == 2:
            words = words[1:]
        rows.append((i, f"{prose(i, i % 9, 3000)} {', '.join(words).upper()}\n{prose(i + 70, i % 7, 3000)}"))
    rows += [(100, None), (101, ""), (102, "word " * 20_000), (103, "the same words " * 40), (104, prose(3, 500, 3000))]
    for i, (_, item) in enumerate(items[10:20]):  # the halves of an item swapped, at every distance from a probe
        words = item.split()
        half = len(words) // 2
        rows += [(200 + 10 * i + k, " ".join([prose(300 + i, k, 3000), *words[half:], *words[:half], prose(i, 9, 3000)])) for k in range(4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS start", "2 AS words", "3 AS item_id")
    got = {(r.doc_id, r.item_id) for r in find_leaks(frame, spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "1 AS doc_id")).collect()}
    expected = by_hand(rows, items)
    assert got == expected and len(expected) > 40 and any(i >= 200 for i, _ in expected)


def test_odd_rows(spark, prose):
    text = prose(1, 20)
    items = spark.createDataFrame([(1, text), (1, text), (None, text)], "item_id long, text string")
    rows = spark.createDataFrame([(5, text), (5, text), (None, text)], "doc_id long, text string")
    assert [tuple(r) for r in find_leaks(rows, items).collect()] == [(5, 1, 0, 20, 1.0)]
    assert find_leaks(rows.limit(0), items).count() == find_leaks(rows, items.limit(0)).count() == 0


def test_short_items_are_found_at_every_place(spark, prose):
    items = [(1, "who wrote this old song"), (2, "name the largest lake of peru"), (3, "in which year did the war end"), (4, "la li la li la li"), (5, "four words are few")]
    rows = [(10 * j + k, f"{prose(j, k, 3000)} {item}? {prose(k, 4 - k, 3000)}") for j, item in items for k in range(5)]
    rows += [(100, "li la li la li la"), (101, "who wrote this old tune"), (102, "wrote this old song"), (103, prose(9, 300))]
    got = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert got == by_hand(rows, items) and len(got) >= 20


def test_all_near_fingerprints_meet_once(spark):
    draw = random.Random(5)

    def signed(x):
        return x - 2**64 if x >= 2**63 else x

    items = [draw.getrandbits(64) for _ in range(40)]
    windows = [item ^ sum(1 << b for b in draw.sample(range(64), apart)) for item in items for apart in (0, 3, 12, 15, 15, 16, 20)]
    expected = sorted((signed(w), signed(i)) for w in windows for i in items if (w ^ i).bit_count() <= RADIUS)
    left = spark.createDataFrame([(9, signed(w)) for w in windows], "n_words int, simhash long")
    right = spark.createDataFrame([(n, signed(i)) for i in items for n in (8, 9)], "n_words int, item_simhash long")
    for small in (True, False):
        assert sorted((r.simhash, r.item_simhash) for r in near_fingerprints(left, right, small).collect()) == expected

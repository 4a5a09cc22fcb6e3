import random
import re
from collections import Counter, defaultdict

from cadence.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_hand(rows, top):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= 3]

        def chances(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        whole = chances(sum((counts[lang, s] for s in sources), Counter()))
        own = {s: chances(counts[lang, s]) for s in sources}
        f = lambda p, q: (p - q) ** 2 // q
        for s in sources:
            pair = [(o, sum(f(own[s][t], own[o][t]) for t in kept)) for o in sources - {s}]
            term = [(t, f(own[s][t], whole[t])) for t in kept if counts[lang, s][t] and own[s][t] > whole[t]]
            for part, found, most in (("pair", pair, None), ("term", term, top)):
                found.sort(key=lambda x: (-x[1], x[0].encode()))
                out |= {(lang, s, part, item, value, k) for k, (item, value) in enumerate(found[:most], 1)}
    return out


def test_matches_brute_force(spark):
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("the", "É", "zu", "Wort", "日本", "a") for b in ("", "x", "é", "ß", "ing", "Q", "🙂")]
    rows = []
    for _ in range(400):
        lang = rng.choice(["en", "de", None])
        source = rng.choice(["web", "web", "web", "news", "Büro", None, f"rare{rng.randrange(9)}"])
        some = rng.sample(words, 12)
        rows.append((rng.choice([" ", "1", "-"]).join(rng.choices(some, k=rng.randrange(60))), lang, source))
    rows += [(None, "en", "silent"), ("", "fr", "a"), ("once", "fr", "b"), ("only one source " * 3, "it", "x"), ("word " * 90_000, "en", "web")]
    frame = spark.createDataFrame(rows, "text string, lang string, source string").selectExpr("*", "1 AS n", "2 AS id", "3 AS term", "map('a', 1) AS total")
    for top in (5, 200):
        got = [tuple(r) for r in source_divergence(frame, top_terms=top).collect()]
        assert len(got) == len(set(got))
        assert set(got) == by_hand(rows, top)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0

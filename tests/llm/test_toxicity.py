import random

from cadence.llm import toxicity as tx

SCHEMA = "doc_id long, text string, toxic int"


def kinds(spark, *texts):
    """The kinds of clause in each text, as (threat, aimed, negated, reported)."""
    import pyarrow as pa

    found, _ = tx._clauses(pa.array(texts, pa.string()), tx.ToxicityGrammar({"idiot": 3.0}, tx.GIVEN_WEIGHTS).memo())
    return [[k for k, value in zip(tx.KINDS, row, strict=True) if value] for row in found]


def test_the_clause_around_a_hit(spark):
    # Insults and threats made up for the test.
    assert kinds(
        spark, "You are an idiot", "idiots everywhere", "He is not an idiot", "She said he was an idiot.", "It was said. Idiot, no.", "I will kill you", "kill time. You see",
        "you one two three four five idiot", "idiot one two you", "never\nidiot", None, "", "peace", "you idiot! They kill the idiot",
    ) == [
        [(0, 1, 0, 0)], [(0, 0, 0, 0)], [(0, 1, 1, 0)], [(0, 1, 0, 1)], [(0, 0, 0, 0)], [(1, 1, 0, 0)], [(1, 0, 0, 0)],
        [(0, 0, 0, 0)], [(0, 1, 0, 0)], [(0, 0, 0, 0)], [], [], [], [(0, 1, 0, 0), (1, 1, 0, 0)],
    ]


def test_learns_stems_and_leaves_clean_texts_alone(spark, prose):
    # Insults are the made-up stem "zwurg" with endings; reported ones are labelled clean.
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = prose(i, 60, 3000).split()
        kind = i % 9
        if kind in (0, 1):
            words.insert(rng.randrange(60), f"Zwurg{rng.choice(['', 'el', 'ö', 'ing', f'x{i}'])}")
        if kind == 2:
            words[20:20] = ["she", "said", "zwurgel"]
        rows.append((i, " ".join(words), int(kind < 2)))
    rows += [(1000 + k, "one text that was copied many times over", 1) for k in range(60)]
    frame = spark.createDataFrame(rows, SCHEMA)
    train = frame.where("doc_id % 4 > 0")
    grammar = tx.fit_toxicity(train.drop("toxic"), frame.selectExpr("doc_id", "toxic", "1 AS text"))
    assert any("zwurg".startswith(s) for s in grammar.stems) and not any(s.startswith(("copi", "many")) for s in grammar.stems)
    got = {r.doc_id: r for r in tx.score_toxicity(frame.selectExpr("*", "1 AS score"), grammar).collect()}
    held = [r for r in rows if r[0] % 4 == 0 and r[0] < 1000]
    assert sum(got[i].predicted == toxic for i, _, toxic in held) >= 0.98 * len(held)


def test_odd_rows_and_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    odd = spark.createDataFrame([(1, None, 1), (1, "", 0), (None, "you stupid scum", 1), (3, "idiot " * 50_000, None), (4, "12 !", 7), (5, "fine words", 0)], SCHEMA)
    for labelled in (none, odd, odd.where("toxic = 0")):
        grammar = tx.fit_toxicity(labelled, labelled)
        got = sorted(((r.doc_id or 0, r.predicted, r.n_clauses, 0 <= r.score <= 1) for r in tx.score_toxicity(odd, grammar).collect()))
        assert got == [(0, 1, 2, True), (1, 0, 0, True), (1, 0, 0, True), (3, 1, 50_000, True), (4, 0, 0, True), (5, 0, 0, True)]
        assert tx.score_toxicity(none, grammar).count() == 0

import os

from corpus_pipeline import STAGES, drop_contaminated, drop_near_duplicates, run


def test_rows_without_an_id_and_repeated_rows(spark, prose, tmp_path):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (2, c + " more"), (3, None), (4, prose(4, 60)), (4, prose(5, 60))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_duplicates(spark, docs, "")
    expected = [(None, a), (None, b), (1, c), (3, None), (4, prose(4, 60)), (4, prose(5, 60))]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
    spark.createDataFrame([(1, b[:100])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = drop_contaminated(spark, kept, str(tmp_path))
    assert sorted(map(tuple, clean.collect()), key=str) == sorted((r for r in expected if r[1] != b), key=str)


def test_all_stages_keep_columns_of_any_name(spark, prose, tmp_path):
    passage = prose(50, 60)
    texts = [prose(k, 80, 4000) for k in range(12)]
    texts += [texts[3] + " end", f"{prose(20, 40, 4000)} {passage}", f"{prose(21, 40, 4000)} {passage}", None, ""]
    rows = [(k, text, "en", len(text or ""), f"key {k}", k, True, {"a": k}, [k], "x") for k, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, n_chars int, key string, n_words int, copied boolean, tags map<string,int>, places array<int>, `odd name` string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, texts[5][:300])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    columns = docs.schema.simpleString()
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.simpleString() == columns, name
    got = {r.doc_id: r for r in docs.collect()}
    assert set(got) == set(range(15)) - {5, 12}
    for k, r in got.items():
        assert tuple(r)[4:] == rows[k][4:] and r.n_chars == len(r.text)
        assert r.text == (texts[k] if k != 14 else texts[k][: -len(passage)])
    before = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    assert {r.doc_id for r in run(spark, str(tmp_path)).collect()} == set(got)
    assert len(set(os.listdir(spark.conf.get("spark.checkpoint.dir"))) - before) == len(STAGES)


def test_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "some question of a benchmark with enough words in it")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert run(spark, str(tmp_path)).count() == 0

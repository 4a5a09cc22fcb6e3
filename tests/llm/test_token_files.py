import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from cadence.llm.token_files import CodeReader, pack_codes, read_token_files, token_digests, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_any_token_can_be_read_alone():
    rng = np.random.default_rng(1)
    for ids in (rng.integers(0, 2 ** rng.integers(1, 33, 5000), 5000), np.array([7]), np.array([], int), np.full(700, 2**32 - 1), np.arange(65)):
        reader = CodeReader(pack_codes(ids))
        assert len(reader) == len(ids)
        assert (reader[np.arange(len(ids))] == ids).all()
        if len(ids):
            some = rng.integers(0, len(ids), 40)
            assert (reader[some] == ids[some]).all()
            assert reader[some[:1]] == ids[some[0]]


def test_round_trip(spark, prose, tmp_path):
    texts = [prose(i, i % 90) for i in range(200)] + [None, "", " \n ", "It's <|endoftext|> and a<|startoftext|>b, 3.5% <b>", "<|ENDOFTEXT|> Don'T 'STEAL l'X '' ,'s 12ab!?x", "J\u030c T\u0308x a=\u0338b H\u0331 \u03a3 I\u0307", "x\x00y\x1cz \x85q", "É é ́x 中文 🙂", "z" * 3000, "Ünï  CODE\x0b\x0cx", prose(9, 300_000)]
    rows = [(5 * i - 100, t) for i, t in enumerate(texts)]
    write_token_files(spark.createDataFrame(rows[::-1], "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS number").repartition(5), TOKENIZER, 2, str(tmp_path / "ids"))
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_digests(read_token_files(spark, str(tmp_path / "ids"))).collect()}
    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, {}
    for i, t in rows:
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        expected[i] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert got == expected


def test_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, 2, str(tmp_path / "ids"))
    assert read_token_files(spark, str(tmp_path / "ids")).count() == 0

"""Name cleaning and text repair."""

from __future__ import annotations

import string
import unicodedata
import warnings

from hypothesis import given, settings
from hypothesis import strategies as st

from cadence.functions.text import clean_name, repair_text


def codec_repair(s):
    """Brute-force repair with Python's codecs: escapes, then UTF-8 bytes."""
    if not s:
        return s
    try:
        # The codec keeps unknown escapes such as \q and warns about them.
        with warnings.catch_warnings():
            warnings.simplefilter("ignore", DeprecationWarning)
            unescaped = s.encode("latin1").decode("unicode-escape")
        return unescaped.encode("latin1").decode("utf-8").strip('"')
    except UnicodeError:
        return s.strip('"')


def repaired(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(repair_text("s")).collect()]


def test_repair_golden_cases(spark):
    cases = {
        "Caf\\303\\251": "Café",
        "CafÃ©": "Café",
        '"Hi"': "Hi",
        'a\\"b\\"': 'a"b',
        "": "",
        None: None,
        # Where the codec would fail, the text keeps all but its edge quotes.
        "é": "é",
        "日": "日",
        "bad\\351": "bad\\351",
        '"日本"': "日本",
        "\\x41\\xc3\\xa9": "Aé",
        "\\x41\\u00e9": "\\x41\\u00e9",
        "tab\\there": "tab\there",
        "line\\": "line\\",
        "\\q\\8": "\\q\\8",
        "\\x4": "\\x4",
        "\\u0041BC": "ABC",
        "\\777": "\\777",
        '""""': "",
    }
    assert repaired(spark, list(cases)) == list(cases.values())


ALPHABET = string.ascii_letters + string.digits + ' "\\\'xunNabfrtv01234567\n' + "éÃ©日ÿĀ"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.text(alphabet=ALPHABET, max_size=12), st.sampled_from(["\\N{", "}", "\\N{nbsp}", "\\N{Digit One}"])), max_size=4).map("".join), min_size=1, max_size=30))
def test_repair_matches_codec(spark, values):
    assert repaired(spark, values) == [codec_repair(v) for v in values]


def test_named_escapes(spark):
    names = [unicodedata.name(chr(c), "") for c in range(0x180)] + "nul,Line Feed,eol,lf,bel,BELL,shy,single-shift-2,apc,NO SUCH NAME,".split(",")
    values = [f"a\\N{{{name}}}b" for name in names] + ["\\N{LATIN SMALL LETTER A", "\\N", "\\N{DIGIT ONE}\\N{digit two}", "\\303\\N{COPYRIGHT SIGN}"]
    assert repaired(spark, values) == [codec_repair(v) for v in values]
    assert repaired(spark, values[-2:]) == ["12", "é"]


def test_clean_name_laws(spark):
    names = ['Artist "7"', "back\\slash", '"\\"', "plain", "“curly”", None, ""]
    df = spark.createDataFrame([(n,) for n in names], "s string")
    rows = df.select("s", clean_name("s").alias("c"), clean_name(clean_name("s")).alias("cc")).collect()
    for r in rows:
        assert r.c == r.cc
        if r.s is None:
            assert r.c is None
        else:
            assert '"' not in r.c and "\\" not in r.c
            assert r.c == r.s.replace('"', "").replace("\\", "")

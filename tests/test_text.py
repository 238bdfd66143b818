import random
import re

from pyspark.sql import functions as F

from tagstream.functions.text import count_message, decode_text, hashtags, report_line


def tags_of(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    rows = df.select("i", hashtags("text").alias("tags")).orderBy("i").collect()
    return [r.tags for r in rows]


def test_hashtag_edge_cases(spark):
    # Posts made up for the test, each showing one extraction rule.
    cases = {
        "#a #a #A": ["#a", "#a", "#A"],
        "#a#b": ["#a", "#b"],
        "##a # #": ["#a"],
        "x#y http://h/p#frag": ["#y", "#frag"],
        "#café #日本 #naïve": ["#caf", "#na"],
        "#1 #_ #a-b #c.d": ["#1", "#_", "#a", "#c"],
        "it&#39;s": ["#39"],
        "＃wide": [],
        "#a\n#b": ["#a", "#b"],
        "": [],
        None: [],
    }
    assert tags_of(spark, list(cases)) == list(cases.values())


def test_hashtags_match_python_ascii_regex(spark):
    rng = random.Random(7)
    # Random made-up posts over an alphabet rich in tag edge cases.
    alphabet = list("#####abcXYZ019_ -.,\n\t&;:/") + ["é", "日", "＃", "😀", "�"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    expected = [re.findall(r"#\w+", t, re.ASCII) for t in texts]
    assert tags_of(spark, texts) == expected


def test_decode_replaces_invalid_sequences(spark):
    # Deliberately corrupted UTF-8, made up for the test.
    values = [b"#a\xff#b", b"\xe2\x82", b"a\xf0\x9f\x98", b"\xed\xa0\x80x", b"ok", b"", None, b"\xe2\x82\xac\x80"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v binary")
    got = [r.t for r in df.select("i", decode_text("v").alias("t")).orderBy("i").collect()]
    assert got == [None if v is None else v.decode("utf-8", "replace") for v in values]
    assert got[0] == "#a�#b"


def test_message_formats(spark):
    df = spark.createDataFrame([("#a", 3)], "hashtag string, n long")
    row = df.select(count_message(F.col("n")).alias("m"), report_line().alias("l")).first()
    assert row.m == "Preprocessed tweets in last 10 seconds (3 total tweets):"
    assert row.l == "#a|3\n"


def test_tag_prefilter_keeps_every_record_with_a_tag(spark):
    from tagstream.operators.records import may_have_tags

    # Deliberately corrupted UTF-8, made up for the test: a '#' right after an
    # invalid lead byte still starts a tag once the value is decoded.
    values = [b"\xf0#ab", b"\xe2#x", b"#a", b"plain", b"\xff\xfe#q", b"", None, b"\xf0\x9f\x98\x80#ok"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    kept = {r.i for r in may_have_tags(df).collect()}
    tagged = {i for i, v in enumerate(values) if v is not None and re.findall(r"#\w+", v.decode("utf-8", "replace"), re.ASCII)}
    assert tagged <= kept
    assert kept == {0, 1, 2, 4, 7}

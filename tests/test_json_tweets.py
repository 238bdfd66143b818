"""Fields of JSON posts. All posts here are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tagstream.functions.json_tweets import with_tweet_fields
from tagstream.plans import jobs

SENT = "Mon May 04 00:00:10 +0000 2026"
TIME = dt.datetime(2026, 5, 4, 0, 0, 10)
FULL = {"id": 7, "created_at": SENT, "user": {"screen_name": "Ann"}, "lang": "en", "text": 'a #b "é" \U0001f600\n'}


def fields(spark, texts):
    posts = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    return [tuple(r)[1:] for r in with_tweet_fields(posts).orderBy("i").collect()]


def test_strict_and_lenient_texts_give_equal_fields(spark):
    """A comma before the last bracket makes Spark's parser refuse a text, so it is read in Python."""
    tweets = [
        FULL,
        {},
        {"id": "7", "created_at": "2026-05-04", "user": "Ann", "lang": None, "text": ["#a"]},
        {"id": 7.5, "created_at": 3, "user": {"screen_name": {"a": 1}}, "lang": True, "text": ""},
        {"id": -(2**63), "text": " \ud83d alone "},
        {"id": 2**63, "created_at": "Mon Foo 04 00:00:10 +0000 2026", "user": None, "text": "x"},
        {"id": 0, "created_at": "Mon May 04 02:00:10 +0200 2026", "user": [{"screen_name": "no"}], "text": "null"},
    ]
    strict = [json.dumps(t) for t in tweets]
    lenient = [s[:-1] + (",}" if len(s) > 2 else "} rest") for s in strict]
    want = [
        (True, 7, TIME, "Ann", "en", FULL["text"]),
        (True, None, None, None, None, None),
        (True, None, None, None, None, None),
        (True, None, None, None, None, ""),
        (True, -(2**63), None, None, None, " ? alone "),
        (True, None, None, None, None, "x"),
        (True, 0, TIME, None, None, "null"),
    ]
    assert fields(spark, strict) == want
    assert fields(spark, lenient) == want


def test_other_texts(spark):
    got = fields(spark, ["{id: 12 , 'text': 'it\\'s #a', user: {screen_name: 'Bo'}} #b", "#a", None, '{"id":1,"id":2}', '{"id":1'])
    assert got == [(True, 12, None, "Bo", None, "it's #a"), *[(False, *[None] * 5)] * 4]


def test_table_has_the_same_records_as_the_json_check(spark, sf01, tmp_path):
    table = jobs.json_tweet_table(spark, sf01, str(tmp_path))
    flags = jobs._json_flags(jobs.load_records(spark, sf01)).distinct()
    keys = ["partition", "offset"]
    assert table.select(*keys).exceptAll(flags.where("accepted").select(*keys)).isEmpty()
    assert table.count() == flags.where("accepted").count() > 0
    assert table.where(F.size("hashtags") > 0).count() > 0
    assert table.where("tweet_id is not null and created_at is not null").count() > 0


def test_json_check_keeps_tags_of_accepted_records_only(spark):
    texts = ['{"t":"#a #b"} #c', "{t:'#d'}", "plain #e", '{"t":1}', None, "#f", "#f"]
    records = spark.createDataFrame(list(enumerate(texts)), "offset long, text string")
    records = records.select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", F.encode("text", "UTF-8").alias("value"))
    got = [(r.accepted, r.tags) for r in jobs._json_flags(records).orderBy("offset").collect()]
    assert got == [(True, ["#a", "#b", "#c"]), (True, ["#d"]), (False, None), (True, []), *[(False, None)] * 3]

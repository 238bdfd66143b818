import json
import random

from tagstream.functions.json_object import json_object_flag, starts_with_object


def test_lenient_object_rules():
    # Texts made up for the test: valid, lenient and broken JSON objects.
    cases = {
        '{"text":"#a","color":"#fff"}': True,
        "{}": True,
        '["#a"]': False,
        "#a": False,
        '{"text":"#a': False,
        "{'text':'#a'}": True,
        '{text:"#a"}': True,
        '{"t":"#a"} #b': True,
        '{"t":"#a","t":"#b"}': False,
        '{"t":"#a",}': True,
        ' \t\n{"a": [1, 2, {"b": null}], "c": true}': True,
        "": False,
        "   ": False,
        None: False,
        '{"a":1 "b":2}': False,
        '{"a": #fff}': False,
        '{"a":"line\nbreak"}': False,
        '{"a":"\\u00e9"}': True,
        '{"a":"\\q"}': False,
        '{"a":[1,2}': False,
        '{"a":{"b":1}': False,
    }
    for text, accepted in cases.items():
        assert starts_with_object(text) is accepted, text


def test_deep_nesting_is_parsed_not_refused():
    deep = '{"a":' + "[" * 5000 + "1" + "]" * 5000 + "}"
    assert starts_with_object(deep)
    assert starts_with_object('{"a":' * 3000 + "1" + "}" * 3000)
    assert not starts_with_object(deep[:-1])


def test_strict_json_objects_are_accepted():
    rng = random.Random(3)
    for _ in range(200):
        obj = {f"k{i}": rng.choice([1, -2.5, "#x y", None, True, [1, "a"], {"n": "#b"}]) for i in range(rng.randint(0, 5))}
        assert starts_with_object(json.dumps(obj))


def test_flag_column_prefilters_in_jvm(spark):
    # Made-up posts for the test.
    texts = ['{"t":"#a"}', "plain #a", None, '  {t:1,}', '[{"t":1}]']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    got = [r.ok for r in df.select("i", json_object_flag("text").alias("ok")).orderBy("i").collect()]
    assert got == [True, False, False, True, False]


def test_each_text_is_parsed_once(spark):
    df = spark.createDataFrame([('{"t":1}',)], "text string").select(json_object_flag("text").alias("ok"))
    assert df._jdf.queryExecution().executedPlan().toString().count("parseJson") == 1

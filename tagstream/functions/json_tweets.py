"""Typed fields of posts sent as JSON objects.

Ordinary JSON is read by Spark's own parser. Only texts that start with '{' and
that it refuses are read in Python, by the lenient rules of ``json_object``.
Both give the same fields.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagstream.functions.json_object import read_object

# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEXT_FIELDS = {"created": ("created_at",), "screen_name": ("user", "screen_name"), "lang": ("lang",), "text": ("text",)}
_SENT_AT = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d [+-]\d{4} \d{4})$"


def _at(tweet: dict | None, path: tuple[str, ...]) -> object:
    for name in path:
        tweet = tweet.get(name) if isinstance(tweet, dict) else None
    return tweet


def _string(value: object) -> str | None:
    """A string as Spark holds it: half of a surrogate pair alone becomes '?'."""
    if not isinstance(value, str):
        return None
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "surrogatepass").encode("utf-8", "replace").decode()


_FIELDS = T.StructType([T.StructField("accepted", T.BooleanType()), T.StructField("tweet_id", T.LongType()), *(T.StructField(name, T.StringType()) for name in _TEXT_FIELDS)])


@F.pandas_udf(_FIELDS)
def _lenient_fields(texts: pd.Series) -> pd.DataFrame:
    tweets = [read_object(text) for text in texts]
    ids = [_at(tweet, ("id",)) for tweet in tweets]
    fields = {"accepted": [tweet is not None for tweet in tweets], "tweet_id": pd.array([x if isinstance(x, int) and -(2**63) <= x < 2**63 else None for x in ids], "Int64")}
    return pd.DataFrame(fields | {name: pd.Series([_string(_at(tweet, path)) for tweet in tweets], dtype=object) for name, path in _TEXT_FIELDS.items()})


def _sent_time(created: Column) -> Column:
    return F.try_to_timestamp(F.nullif(F.regexp_extract(created, _SENT_AT, 1), F.lit("")), F.lit("MMM dd HH:mm:ss Z yyyy"))


def with_tweet_fields(posts: DataFrame, text: str = "text") -> DataFrame:
    """Replace the column ``text`` by accepted, tweet_id, created_at, screen_name, lang and text of the object in it.

    ``accepted`` is false where the column doesn't start with a JSON object.
    A field that is missing, null or of another type or form is null.
    """
    opens = F.coalesce(F.col(text).rlike(r"^[\x00-\x20]*\{"), F.lit(False))
    posts = posts.withColumn("_object", F.try_parse_json(F.when(opens, F.col(text))))
    posts = posts.withColumn("_lenient", _lenient_fields(F.when(opens & F.col("_object").isNull(), F.col(text))))

    def field(path: tuple[str, ...], kind: str, name: str) -> Column:
        value = F.try_variant_get("_object", "$." + ".".join(path), "variant")
        typed = F.when(F.schema_of_variant(value) == kind, F.try_variant_get("_object", "$." + ".".join(path), kind))
        return F.when(F.col("_object").isNotNull(), typed).otherwise(F.col(f"_lenient.{name}"))

    return posts.select(
        *[F.col(name) for name in posts.columns if name not in (text, "_object", "_lenient")],
        (F.col("_object").isNotNull() | F.coalesce("_lenient.accepted", F.lit(False))).alias("accepted"),
        field(("id",), "BIGINT", "tweet_id").alias("tweet_id"),
        _sent_time(field(_TEXT_FIELDS["created"], "STRING", "created")).alias("created_at"),
        *[field(_TEXT_FIELDS[name], "STRING", name).alias(name) for name in ("screen_name", "lang", "text")],
    )

"""Lenient reading of the JSON object that a text starts with.

After leading white space (any character up to U+0020) the text must hold one
object. Names may be unquoted, strings may have single or double quotes, a
comma may stand before a closing bracket, and anything after the closing brace
is ignored. A name repeated within one object, a truncated object, an array,
plain text, empty text and null are rejected.

Ordinary JSON is accepted by Spark's own parser. Only texts that start with
'{' and that it refuses are looked at in Python.
"""

from __future__ import annotations

import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDF, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ESCAPE = r"""\\(?:[btnfr"'\\/]|u[0-9a-fA-F]{4})"""
_TOKEN = re.compile(
    rf"""[\x00-\x20]*(?:
        "(?P<double>(?:[^"\\\x00\n\r]|{_ESCAPE})*+)"
      | '(?P<single>(?:[^'\\\x00\n\r]|{_ESCAPE})*+)'
      | (?P<bare>[^\x00-\x20\[\]{{}},:;="'/\\\#][^\x00-\x1f\[\]{{}},:;="/\\\#]*+)
      | (?P<mark>[\[\]{{}},:])
    )""",
    re.VERBOSE,
)
_WHOLE = re.compile(r"-?(?:0|[1-9][0-9]{0,18})")
_CONTROL = {"b": "\b", "t": "\t", "n": "\n", "f": "\f", "r": "\r"}

# What may come next, by what was just read: text stands for a string or word.
_AFTER = {"{": {"text", "}"}, "name": {":"}, ":": {"text", "{", "["}, "[": {"text", "{", "[", "]"}, "value": {","}}


def _plain(quoted: str) -> str:
    """A quoted name without its escapes, so that two spellings of one name are equal."""
    return re.sub(r"\\(?:u(....)|(.))", lambda m: chr(int(m[1], 16)) if m[1] else _CONTROL.get(m[2], m[2]), quoted)


def _value(token: re.Match) -> str | int | None:
    """A quoted string without its escapes, or a whole number; other unquoted words have no value here."""
    if token["bare"] is None:
        return _plain(token["double"] if token["double"] is not None else token["single"])
    return int(token["bare"]) if _WHOLE.fullmatch(token["bare"].rstrip()) else None


def read_object(text: str | None) -> dict | None:
    """The leniently valid JSON object that ``text`` starts with (after blanks), or None.

    Of unquoted values only whole numbers are kept; true, fractions and words are None.
    """
    inside: list[dict | list] = []  # the open objects and arrays
    allowed, at = {"{"}, 0

    def put(value: object) -> None:
        if inside and isinstance(inside[-1], dict):
            inside[-1][next(reversed(inside[-1]))] = value  # under the name read last
        elif inside:
            inside[-1].append(value)

    while token := _TOKEN.match(text or "", at):
        at, mark = token.end(), token["mark"] or "text"
        if mark not in allowed:
            return None
        if mark == "text" and isinstance(inside[-1], dict) and "}" in allowed:
            name = token["bare"].rstrip() if token["bare"] else _plain(token["double"] or token["single"] or "")
            if name in inside[-1]:
                return None
            inside[-1][name] = None
            allowed = _AFTER["name"]
        elif mark in "{[":
            opened = {} if mark == "{" else []
            put(opened)
            inside.append(opened)
            allowed = _AFTER[mark]
        elif mark == ":":
            allowed = _AFTER[":"]
        elif mark == ",":
            allowed = _AFTER["{" if isinstance(inside[-1], dict) else "["]
        else:  # a value has ended: a string, a word, or what a bracket closes
            if mark == "text":
                put(_value(token))
            else:
                closed = inside.pop()
                if not inside:
                    return closed
            allowed = _AFTER["value"] | {"}" if isinstance(inside[-1], dict) else "]"}
    return None


def starts_with_object(text: str | None) -> bool:
    """True when ``text`` starts (after blanks) with a leniently valid JSON object."""
    return read_object(text) is not None


@F.pandas_udf(T.BooleanType())
def _object_flags(texts: pd.Series) -> pd.Series:
    return texts.map(starts_with_object).astype(bool)


def json_object_flag(text: str | Column = "text") -> Column:
    """Column: the text starts with a JSON object under the lenient rules.

    What Spark's parser accepts reaches Python as an empty object, so Python's
    answer holds for every text and none is parsed by Spark a second time.
    """
    col = F.col(text) if isinstance(text, str) else text
    opens = F.coalesce(col.rlike(r"^[\x00-\x20]*\{"), F.lit(False))
    strict = F.try_parse_json(col).isNotNull()
    return _object_flags(F.when(opens, F.when(strict, "{}").otherwise(col)))

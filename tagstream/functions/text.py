"""Scalar column expressions shared by every job.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Topic names of the job: the tweet input, the operator's reset requests and
# the two output topics (ranked report, running tweet total).
INPUT_TOPIC = "twitter-topic"
RESET_TOPIC = "reset-value-topic"
REPORT_TOPIC = "popular-hashtag-topic"
COUNT_TOPIC = "tweet-count-topic"

# A hashtag: '#' then one or more ASCII letters, digits or '_', as long as
# possible, with no boundary required before the '#'. Java regex without
# flags, so \w is ASCII-only: '#café' gives '#caf', '#日本' gives nothing.
HASHTAG_PATTERN = r"#\w+"

# Console status line per batch, and one line of the hashtag report.
COUNT_MESSAGE = "Preprocessed tweets in last 10 seconds (%d total tweets):"
REPORT_LINE = "%s|%d\n"

# Length of one micro-batch.
BATCH_SECONDS = 10


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_text(value: str | Column = "value") -> Column:
    """Value bytes as UTF-8 text; each maximal invalid subpart becomes U+FFFD.

    Null stays null, empty stays empty; nothing is trimmed or normalised.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_text(value: str | Column = "value") -> Column:
    """True when the value bytes are well-formed UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(value).cast("string"))


def hashtags(text: str | Column = "text") -> Column:
    """All hashtag matches of a text, left to right, repeats and case kept.

    Null text gives an empty array, so a null post is a post without tags.
    """
    return F.coalesce(
        F.regexp_extract_all(_col(text), F.lit(HASHTAG_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def count_message(n: str | Column = "n") -> Column:
    """The console status line for a batch of ``n`` tweets."""
    return F.format_string(COUNT_MESSAGE, _col(n))


def report_line(hashtag: str | Column = "hashtag", n: str | Column = "n") -> Column:
    """One report line: tag, vertical bar, count, newline."""
    return F.format_string(REPORT_LINE, _col(hashtag), _col(n))


def report_of_lines(line: str = "line", n: str = "n", hashtag: str = "hashtag") -> Column:
    """Aggregate: concatenate a group's report lines by count desc, tag asc.

    String order in Spark is binary UTF-8 order, which is code-point order,
    so '#B' sorts before '#a'.
    """
    return F.expr(f"listagg({line}, '') WITHIN GROUP (ORDER BY {n} DESC, {hashtag} ASC)")


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(_col(ts))

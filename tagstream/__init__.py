"""Hashtag and volume analytics for streams of short text posts, on Spark.

Posts arrive as message-bus records (key, value bytes, topic, partition,
offset, timestamp). The library decodes them, cuts them into 10-second
micro-batches, extracts, counts and ranks hashtags, keeps running totals
that survive restarts, and publishes reports to a bus, files or the
console. Every transform is a ``DataFrame -> DataFrame`` function made of
built-in Spark expressions, so the same code serves live Structured
Streaming queries and batch replay of stored records.
"""

from tagstream.functions.text import (
    COUNT_TOPIC,
    HASHTAG_PATTERN,
    INPUT_TOPIC,
    REPORT_TOPIC,
    RESET_TOPIC,
)

__all__ = ["COUNT_TOPIC", "HASHTAG_PATTERN", "INPUT_TOPIC", "REPORT_TOPIC", "RESET_TOPIC"]

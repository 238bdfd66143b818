"""Helpers that land record files one batch at a time for stream tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

from tagstream.sources.records import RECORD_SCHEMA

_ARROW_SCHEMA = pa.schema(
    [
        ("key", pa.binary()),
        ("value", pa.binary()),
        ("topic", pa.string()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("timestampType", pa.int32()),
    ]
)
assert [f.name for f in _ARROW_SCHEMA] == RECORD_SCHEMA.fieldNames()

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def land(folder: str, name: str, rows: list[dict], mtime: float) -> str:
    """Write one parquet file of records and give it modification time ``mtime``."""
    os.makedirs(folder, exist_ok=True)
    cols = {f.name: [r.get(f.name) for r in rows] for f in _ARROW_SCHEMA}
    path = os.path.join(folder, name)
    pq.write_table(pa.table(cols, schema=_ARROW_SCHEMA), path)
    os.utime(path, (mtime, mtime))
    return path


def record(topic: str, offset: int, text: str | bytes | None, partition: int = 0, seconds: float = 0.0) -> dict:
    value = text.encode("utf-8") if isinstance(text, str) else text
    return {
        "key": None,
        "value": value,
        "topic": topic,
        "partition": partition,
        "offset": offset,
        "timestamp": T0 + dt.timedelta(seconds=seconds),
        "timestampType": 0,
    }

"""Fixed-length training sequences packed along a space-filling curve.

Each document becomes a point: its token ids, hashed to random directions, are
averaged in four dimensions. The points' places on a Hilbert curve order the
documents, so documents with like words lie close together. Every task packs
its stretch of the curve end to end into sequences of 2048 tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tagstream.llm.tables import Workspace, documents
from tagstream.llm.token_ids import text_encoder, tokenizer_path
from tagstream.llm.words import mix, unit

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE = 2048
DIMENSIONS = 4
BITS = 15
_SPREAD = 12.0  # makes usual documents fill the range of each dimension

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def directions(ids: int) -> np.ndarray:
    """A fixed random direction for every token id."""
    seeds = mix(np.arange(1, ids * DIMENSIONS + 1, dtype=np.uint64))
    return (unit(seeds) * 2 - 1).reshape(ids, DIMENSIONS).astype(np.float32)


def hilbert_key(points: np.ndarray) -> np.ndarray:
    """Places on the Hilbert curve of integer points (rows) with BITS bits a dimension."""
    x = points.T.astype(np.int64).copy()
    step = 1 << (BITS - 1)
    while step > 1:  # undo the turns of the curve, from the largest cells to the smallest
        low = step - 1
        for axis in x:
            turned = (axis & step) != 0
            swap = np.where(turned, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(turned, low, swap)
            axis ^= swap
        step >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip, step = np.zeros_like(x[0]), 1 << (BITS - 1)
    while step > 1:
        flip ^= np.where(x[-1] & step, step - 1, 0)
        step >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(BITS - 1, -1, -1):
        for axis in x:
            key = (key << 1) | ((axis >> bit) & 1)
    return key


def _encoder_task(tokenizer: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        toward = directions(1 << 16)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                codes = [encoder.encode(text.as_py()) + end for text in part["text"]]
                sizes = np.array([len(x) for x in codes]) // encoder.dtype.itemsize
                ids = np.frombuffer(b"".join(codes), encoder.dtype)
                starts = np.cumsum(sizes) - sizes
                mean = np.stack([np.add.reduceat(toward[ids & 0xFFFF, k], starts) for k in range(DIMENSIONS)], axis=1) / sizes[:, None]
                cells = np.minimum((1 << BITS) / (1 + np.exp(-_SPREAD * mean)), (1 << BITS) - 1)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "place": hilbert_key(cells), "ids": pa.array([x.tobytes() for x in np.split(ids.astype(encoder.dtype), starts[1:])], pa.binary())})

    return run


def _lay(held: list[tuple], lengths: list[int], number: int) -> Iterator[tuple]:
    """Lay pieces of documents end to end over sequences of the given lengths."""
    filled = 0
    for doc_id, start, ids, total in held:
        while len(ids):
            take = min(len(ids), lengths[0] - filled)
            yield doc_id, start, take, zlib.crc32(ids[:take].astype("<u4")), total, number, filled
            ids, start, filled = ids[take:], start + take, filled + take
            if filled == lengths[0]:
                lengths, number, filled = lengths[1:], number + 1, 0


def _packer(dtype: str):
    names = [x.split()[0] for x in PIECES.split(", ")]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        held, filled, rows = [], 0, []
        for batch in batches:
            for doc_id, code in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                ids, start = np.frombuffer(code.as_buffer(), dtype), 0
                while start < len(ids):
                    take = min(len(ids) - start, SEQUENCE - filled)
                    held.append((doc_id, start, ids[start : start + take], len(ids)))
                    start, filled = start + take, filled + take
                    if filled == SEQUENCE:
                        rows += _lay(held, [SEQUENCE], number)
                        held, filled, number = [], 0, number + 1
                if len(rows) >= 10_000:
                    yield table(rows)
                    rows = []
        # The rest of the task fills sequences whose lengths are powers of two, which need no padding.
        rows += _lay(held, [1 << k for k in range(SEQUENCE.bit_length(), -1, -1) if filled >> k & 1], number)
        if rows:
            yield table(rows)

    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Pack all texts into sequences; one row per piece of a document in a sequence.

    A text's ids are followed by ``end_id``; a null text is empty. Sequences are
    2048 tokens long, but for the last few of each task, whose lengths are
    smaller powers of two. Every id lies in exactly one piece. Repeated rows
    are packed as often as they occur.
    """
    tokenizer = tokenizer or tokenizer_path(TOKENIZER)
    work = Workspace(docs.sparkSession, "packing")
    encoded = docs.select("doc_id", "text").mapInArrow(_encoder_task(tokenizer, end_id), "doc_id long, place long, ids binary")
    encoded = work.store(encoded, "ids")
    along = encoded.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id", "ids")
    return along.mapInArrow(_packer(text_encoder(tokenizer).dtype.str), PIECES)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents``."""
    return pack_documents(documents(spark, data_dir))

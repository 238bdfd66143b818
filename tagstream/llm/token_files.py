"""Token-id files with random access, as directly addressable codes.

An id is split into 8-bit chunks, lowest first. Level 0 holds the first chunk
of every id, level 1 the second chunk of the ids that have one, and so on. A
bit per chunk says whether the id goes on in the next level, and counts of the
bits before every 512th one (the rank directory) tell where. Any token, or run
of tokens, is thus read from a few bytes at known places.

File layout, little-endian: ``DACF``, uint32 levels, uint64 documents, uint64
tokens, uint64 entries of each level; then int64 document ids (0 for null),
uint8 id-is-null flags, int64 first tokens of the documents and the end; then
for each level its chunks, its continuation bits and its rank directory
(uint64).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagstream.llm.tables import Workspace, documents
from tagstream.llm.token_ids import text_encoder, tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
FILE_TOKENS = 4 << 20
_RANK_BITS = 512


def encode_file(doc_ids: list[int | None], lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The bytes of one file."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest) or not levels:
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        padded = np.zeros(-(-len(more) // _RANK_BITS) * _RANK_BITS, dtype=bool)
        padded[: len(more)] = more
        ranks = np.cumsum(padded.reshape(-1, _RANK_BITS).sum(axis=1), dtype=np.uint64)
        levels.append(((rest & 0xFF).astype(np.uint8), bits, np.concatenate([[np.uint64(0)], ranks])))
        rest = rest[more] >> 8
    head = b"DACF" + np.uint32(len(levels)).tobytes() + np.array([len(doc_ids), len(ids), *(len(x[0]) for x in levels)], dtype="<u8").tobytes()
    names = np.array([x or 0 for x in doc_ids], dtype="<i8").tobytes() + np.array([x is None for x in doc_ids], dtype=np.uint8).tobytes()
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype("<i8").tobytes()
    return b"".join([head, names, bounds, *(part.tobytes() for level in levels for part in level)])


class TokenFile:
    """Reads tokens of a file by position; ``read(start, length)`` fetches bytes of it."""

    def __init__(self, read):
        self._read = read
        levels = int(np.frombuffer(read(4, 4), "<u4")[0])
        self.documents, self.tokens, *sizes = (int(x) for x in np.frombuffer(read(8, 8 * (2 + levels)), "<u8"))
        at = 8 + 8 * (2 + levels)
        self._names, self._nulls, self._bounds = at, at + 8 * self.documents, at + 9 * self.documents
        at = self._bounds + 8 * (self.documents + 1)
        self._levels = []
        for size in sizes:
            bits = at + size
            ranks = bits + -(-size // 8)
            self._levels.append((at, bits, ranks))
            at = ranks + 8 * (-(-size // _RANK_BITS) + 1)

    def doc_ids(self) -> list[int | None]:
        ids = np.frombuffer(self._read(self._names, 8 * self.documents), "<i8").tolist()
        nulls = self._read(self._nulls, self.documents)
        return [None if null else x for x, null in zip(ids, nulls, strict=True)]

    def bounds(self) -> np.ndarray:
        """First token of every document, and the end of the last."""
        return np.frombuffer(self._read(self._bounds, 8 * (self.documents + 1)), "<i8")

    def tokens_at(self, start: int, stop: int) -> np.ndarray:
        """Ids of the tokens from ``start`` to before ``stop``."""
        out = np.zeros(max(0, stop - start), dtype=np.uint32)
        where = np.arange(len(out))
        for k, (chunks, bits, ranks) in enumerate(self._levels):
            if start >= stop:
                break
            out[where] |= np.frombuffer(self._read(chunks + start, stop - start), np.uint8).astype(np.uint32) << (8 * k)
            block = start // _RANK_BITS
            low = block * _RANK_BITS
            more = np.unpackbits(np.frombuffer(self._read(bits + low // 8, -(-(stop - low) // 8)), np.uint8), bitorder="little")[: stop - low].astype(bool)
            before = int(np.frombuffer(self._read(ranks + 8 * block, 8), "<u8")[0]) + int(more[: start - low].sum())
            more = more[start - low :]
            where, start, stop = where[more], before, before + int(more.sum())
        return out


def _writer(folder: str, tokenizer: str, end_id: int):
    """Write a task's documents, in order, as files of about FILE_TOKENS tokens; one row per file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = text_encoder(tokenizer), TaskContext.get().partitionId()
        store, root = fs.FileSystem.from_uri(folder)
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        names, codes, size, number = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            lengths = np.array([len(x) for x in codes]) // encoder.dtype.itemsize
            name = f"{part:07d}-{number:05d}.dac"
            trial = f"{root}/.{name}-{uuid.uuid4().hex}"  # a task that runs again replaces its file as a whole
            with store.open_output_stream(trial) as out:
                out.write(encode_file(names, lengths, np.frombuffer(b"".join(codes), encoder.dtype)))
            store.move(trial, f"{root}/{name}")
            return pa.RecordBatch.from_pydict({"part": [part], "number": [number], "file": [name], "tokens": [int(lengths.sum())]})

        store.create_dir(root, recursive=True)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                names.append(doc_id)
                codes.append(encoder.encode(text.as_py()) + end)
                size += len(codes[-1]) // encoder.dtype.itemsize
                if size >= FILE_TOKENS:
                    yield flush()
                    names, codes, size, number = [], [], 0, number + 1
        if names:
            yield flush()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write all texts' ids, each followed by ``end_id``, in ascending doc_id order (nulls first).

    ``folder`` must be new and on storage that every executor reaches (a path
    or URI that pyarrow opens). Returns one row per file, in order by part and
    number: part, number, file, tokens. Null texts are written as empty ones.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(_writer(folder, tokenizer, end_id), "part long, number long, file string, tokens long")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read every document back: doc_id, start (tokens before it), n_tokens and ids_crc32."""
    placed = files.withColumn("before", F.coalesce(F.sum("tokens").over(Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, before in zip(batch["file"].to_pylist(), batch["before"].to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{name}") as source:
                    file = TokenFile(lambda at, size, source=source: source.read_at(size, at))
                    bounds = file.bounds()
                    ids = file.tokens_at(0, file.tokens).astype("<u4")
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                    yield pa.RecordBatch.from_pydict({"doc_id": pa.array(file.doc_ids(), pa.int64()), "start": bounds[:-1] + before, "n_tokens": np.diff(bounds), "ids_crc32": pa.array(sums, pa.int64())})

    spread = placed.select("file", "before").repartition(max(1, files.count()))
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``documents`` as token-id files and read them back, one row per document."""
    work = Workspace(spark, "token-files")
    folder = work.folder("ids")
    files = work.store(write_token_files(documents(spark, data_dir), folder, tokenizer_path(TOKENIZER)), "files")
    return read_token_files(files, folder)

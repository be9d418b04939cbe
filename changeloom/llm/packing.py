"""Packing documents into training sequences along a space-filling curve.

A document's hashed word vector is projected to a few dimensions; its place on
the Hilbert curve through that space is its sort key.  Documents are sorted by
range of the key and laid end to end, so a sequence holds neighbours.

The stream of each range is cut every ``length`` ids.  What is left at its end
is cut at powers of two, so no sequence needs padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeloom.llm.subwords import word_encoder
from changeloom.llm.text import chunks, hash_each, releasing, utf8, words
from changeloom.session import read_table, run_folder

LENGTH = 2048
END_ID = 1
DIMENSIONS = 3
BITS = 16


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """The place on the Hilbert curve of each row of unsigned coordinates below ``2 ** bits``."""
    x = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for shift in range(bits - 1, 0, -1):
        low = (1 << shift) - 1
        for i in range(len(x)):
            high = (x[i] >> shift) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    turn = np.zeros(len(points), np.int64)
    for shift in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> shift) & 1 == 1, (1 << shift) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for shift in range(bits - 1, -1, -1):
        for own in x:
            key = key << 1 | (own ^ turn) >> shift & 1
    return key


def _places(hashes: np.ndarray, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hilbert keys of the mean word vectors; a word's vector is made from its hash."""
    points = np.zeros((len(at) - 1, DIMENSIONS), np.int64)
    count = np.maximum(np.diff(at), 1)
    for d in range(DIMENSIONS):
        own = (hashes >> np.uint64(21 * d) & np.uint64(0x1FFFFF)).astype(np.float64) / (1 << 20) - 1
        mean = np.diff(np.concatenate([[0.0], np.cumsum(own[codes])])[at]) / count
        points[:, d] = (np.tanh(4 * mean) + 1) / 2 * ((1 << BITS) - 1)
    return hilbert_keys(points)


def tokenised(texts: pa.Array, path: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Each text's ids with END_ID at the end as little-endian bytes, their number, and the text's key on the curve.

    The tokenizer never joins characters across white space, so each distinct word is encoded once.
    An id takes 2 or 4 bytes, by the vocabulary's size.
    """
    found, at = words(*utf8(texts))
    coded = found.dictionary_encode()
    codes, encoder = coded.indices.to_numpy(), word_encoder(path)
    ids, starts = encoder.encode(coded.dictionary.cast(pa.large_string()))
    # The end of a text counts as one more word.
    ids, starts = np.append(ids, END_ID).astype("<u2" if encoder.size <= 1 << 16 else "<u4"), np.append(starts, len(ids) + 1)
    spelled = pa.LargeListArray.from_arrays(pa.array(starts), pa.array(ids)).take(pa.array(np.insert(codes, at[1:], len(starts) - 2)))
    bounds = spelled.offsets.to_numpy()[at + np.arange(len(at))]
    flat = spelled.flatten().to_numpy()
    held = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(bounds * flat.itemsize), pa.py_buffer(flat)])
    return held.cast(pa.binary()), np.diff(bounds), _places(hash_each(coded.dictionary), codes, at)


def _tokens(path: str):
    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            ids, count, key = tokenised(part["text"], path)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(key), pa.array(count), ids], ["id", "key", "doc_tokens", "ids"])

    return run


def _cuts(start: int, size: int, room: int, length: int) -> Iterator[tuple[int, int]]:
    """Pieces of ``size`` ids from ``start`` that fill ``room`` and then whole sequences."""
    end = start + size
    while start < end:
        take = min(room, end - start)
        yield start, take
        start, room = start + take, length


def _packed(length: int):
    """Lays the documents of a range end to end and cuts the stream into sequences."""

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        sequence, filled = TaskContext.get().partitionId() << 33, 0
        pending: list[tuple[object, int, np.ndarray, int]] = []  # the pieces of the open sequence
        kind = pa.null()

        def rows(pieces: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), *(pa.array(c, pa.int64()) for c in columns[1:])], names)

        def closed(pieces: list[tuple[object, int, np.ndarray, int]], sequence: int) -> Iterator[tuple]:
            offset = 0
            for key, start, ids, total in pieces:
                yield key, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset
                offset += len(ids)

        for batch in batches:
            kind, out = batch["id"].type, []
            for key, total, data in zip(batch["id"].to_pylist(), batch["doc_tokens"].to_pylist(), batch["ids"], strict=True):
                ids = np.frombuffer(data.as_buffer(), np.uint16 if data.as_buffer().size == 2 * total else np.uint32).astype("<u4")
                for start, take in _cuts(0, total, length - filled, length):
                    pending.append((key, start, ids[start : start + take], total))
                    filled += take
                    if filled == length:
                        out += closed(pending, sequence)
                        sequence, filled, pending = sequence + 1, 0, []
            if out:
                yield rows(out, kind)
        out = []
        while pending:
            room, now, rest = 1 << (filled.bit_length() - 1), [], []
            filled -= room
            for key, start, ids, total in pending:
                take = min(room, len(ids))
                room -= take
                if take:
                    now.append((key, start, ids[:take], total))
                if take < len(ids):
                    rest.append((key, start + take, ids[take:], total))
            out += closed(now, sequence)
            sequence, pending = sequence + 1, rest
        if out:
            yield rows(out, kind)

    return run


def packed(docs: DataFrame, tokenizer: str, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents in their sequences, at most ``length`` ids each.

    ``start`` and ``length`` say which ids of the document a piece holds,
    ``sequence_id`` and ``offset`` where it lies; ``ids_crc32`` is its checksum.
    An empty or null text is one END_ID.  ``tokenizer`` is the path of a
    tokenizer file that every executor can read.
    """
    folder, kind = run_folder(docs.sparkSession, "document-tokens"), docs.schema[id_col].dataType.simpleString()
    plain = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    plain.mapInArrow(_tokens(tokenizer), f"id {kind}, key long, doc_tokens long, ids binary").write.parquet(folder)
    table = docs.sparkSession.read.parquet(folder).withColumn("tie", F.xxhash64("id"))
    ordered = table.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").drop("key", "tie")
    pieces = ordered.mapInArrow(_packed(length), f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
    return pieces.withColumnRenamed("id", id_col)


def word_tokenizer() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_packing(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences."""
    return packed(read_table(spark, base, "documents"), word_tokenizer())

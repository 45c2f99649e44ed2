"""Pack documents into fixed-length token sequences along a space-filling curve.

Each document's hashed bag of words is projected to a few dimensions.  The
position of that point on a Hilbert curve orders the documents, so that
neighbours in the order have similar words; they are packed one after another
and cut wherever a sequence is full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.public_bpe import text_encoder
from gustline.llm.text_map import raw_texts, text_rows, text_slices, with_text_columns
from gustline.llm.word_hash import split_words

DIMENSIONS = 4
BITS = 12


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole coordinates below ``2**bits``."""
    x = points.astype(np.int64).T.copy()
    dims = len(x)
    for b in range(bits - 1, 0, -1):  # undo the turns of each level of cells
        low = (1 << b) - 1
        for i in range(dims):
            upper = (x[i] >> b & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            key = key << 1 | (x[i] >> b & 1)
    return key


def _curve_keys(texts: pa.Array) -> dict[str, object]:
    words = split_words([t.lower() for t in raw_texts(texts)])
    count = words.counts
    point = np.zeros((len(count), DIMENSIONS))
    for d in range(DIMENSIONS):  # random signs of the words, averaged
        signs = np.concatenate(([0], np.cumsum((words.hash >> np.uint64(d) & np.uint64(1)).astype(np.int64) * 2 - 1)))
        point[:, d] = (signs[words.first[1:]] - signs[words.first[:-1]]) / np.maximum(count, 1)
    return {"curve": pa.array(hilbert_key(((np.clip(point * 2, -1, 1) + 1) / 2 * (2**BITS - 1)).astype(np.int64), BITS))}


def pack_documents(documents: DataFrame, ranks: str, length: int = 2048, end_id: int = 1,
                   key: str = "doc_id", text: str = "text", special: dict[str, int] | None = None) -> DataFrame:
    """Cut the token ids of all documents into sequences of ``length`` tokens.

    ``ranks`` is a byte-level BPE rank file; ``end_id`` closes each document.
    ``special`` maps strings that are one id wherever a text holds them; by
    default all text is ordinary.
    Returns a row per piece: ``doc_id``, ``start`` (tokens of the document
    before it), ``length``, ``ids`` (packed little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there).

    Sequences are full, but for a few at the end of each range of the curve:
    those have lengths of powers of two and need no padding either.  A null or
    empty text has its closing id alone.
    """
    schema = documents.select(F.col(key).alias("doc_id")).schema.simpleString()[7:-1].replace(":", " ", 1)
    rows = with_text_columns(text_rows(documents, key, text), _curve_keys, "curve long")
    ordered = rows.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id", "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks, tuple((special or {}).items()))
        sequence = TaskContext.get().partitionId() << 40
        kind = None
        full: list[tuple] = []  # pieces of sequences that are done
        held: list[tuple] = []  # pieces of the sequence being filled: document, start, ids, document's tokens
        filled = 0

        def close() -> None:
            nonlocal sequence, held, filled
            offset = 0
            for doc, start, ids, tokens in held:
                full.append((doc, start, len(ids), ids.astype("<u4").tobytes(), tokens, sequence, offset))
                offset += len(ids)
            sequence, held, filled = sequence + 1, [], 0

        def put(doc: object, start: int, ids: np.ndarray, tokens: int, most: int) -> None:
            nonlocal filled
            while len(ids):
                part = ids[:most - filled]
                held.append((doc, start, part, tokens))
                start, ids, filled = start + len(part), ids[len(part):], filled + len(part)
                if filled == most:
                    close()

        def flush() -> pa.RecordBatch:
            columns = list(zip(*full)) or [()] * 7
            full.clear()
            kinds = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, kinds)],
                names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for part in text_slices(batch):
                kind = part.column("doc_id").type
                for doc, words in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    ids = np.append(encoder.encode(words or ""), np.uint32(end_id))
                    put(doc, 0, ids, len(ids), length)
                yield flush()
        rest, left = held, filled
        held, filled = [], 0
        for bit in range(left.bit_length() - 1, -1, -1):  # the rest in sequences of powers of two
            need = left & (1 << bit)
            while need:
                doc, start, ids, tokens = rest.pop(0)
                take = ids[:need]
                if len(take) < len(ids):
                    rest.insert(0, (doc, start + len(take), ids[len(take):], tokens))
                need -= len(take)
                put(doc, start, take, tokens, 1 << bit)
        if full:
            yield flush()

    return ordered.select("doc_id", "text").mapInArrow(
        pack, f"{schema}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

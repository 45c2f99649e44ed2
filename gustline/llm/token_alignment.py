"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes; wherever both have a cut, a group of
aligned tokens ends.  The shared cuts are found by galloping: each end in the
shorter list searches the longer one outwards in doubling steps and then halves
the range found.  Tokens of one group are linked, and the corpus says how often
two ids are linked, which makes a translation table between vocabularies.

Only pair counts cross the shuffle.  The most frequent pairs, a bounded number,
are broadcast to where the documents lie; rarer ones are joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.byte_bpe import load
from gustline.llm.public_bpe import text_encoder
from gustline.llm.scratch import stored
from gustline.llm.text_map import text_rows, text_slices, with_text_columns

#: Pairs whose counts are broadcast, at most.
BROADCAST_PAIRS = 1_000_000
#: Linked pairs that a task holds at a time.
BLOCK = 2_000_000
#: Bytes of text, or of packed ids, that are worked on at a time.
SLICE_BYTES = 1 << 19
_LOW = 0xFFFFFFFF


def common_ends(a: np.ndarray, b: np.ndarray, a_marks: np.ndarray = np.zeros(1, int),
                b_marks: np.ndarray = np.zeros(1, int)) -> tuple[np.ndarray, np.ndarray]:
    """Positions in both rising lists of the values that they share.

    Marks are positions known to lie at about the same values in both lists;
    between two of them, searches start in proportion.
    """
    if len(a) > len(b):
        there, here = common_ends(b, a, b_marks, a_marks)
        return here, there
    # The first b that is no smaller lies at ``low`` to ``high``, once both are far enough apart.
    low = np.interp(np.arange(len(a)), np.append(a_marks, len(a)), np.append(b_marks, len(b))).astype(np.int64)
    high = low.copy()
    todo, step = np.arange(len(a)), 1
    while len(todo):
        left, right, value = low[todo], high[todo], a[todo]
        down = (left > 0) & (b[left - 1] >= value)
        up = (right < len(b)) & (b[np.minimum(right, len(b) - 1)] < value)
        high[todo[down]], low[todo[down]] = left[down] - 1, np.maximum(left[down] - step, 0)
        low[todo[up]], high[todo[up]] = right[up] + 1, np.minimum(right[up] + step, len(b))
        todo, step = todo[down | up], step * 2
    todo = np.flatnonzero(low < high)
    while len(todo):
        middle = (low[todo] + high[todo]) // 2
        fits = b[middle] >= a[todo]
        high[todo[fits]], low[todo[~fits]] = middle[fits], middle[~fits] + 1
        todo = todo[low[todo] < high[todo]]
    here = np.flatnonzero(low < len(b))
    here = here[b[low[here]] == a[here]]
    return here, low[here]


class Pieces:
    """A sentencepiece model and the bytes that each of its pieces stands for."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.bytes = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                      for i, p in ((i, self.model.id_to_piece(i)) for i in range(self.model.get_piece_size()))]
        self.size = np.array([len(b) for b in self.bytes])


@cache
def _pieces(path: str) -> Pieces:
    return Pieces(path)


@cache
def _names(count: int, inner: str, last: str) -> np.ndarray:
    """Decimal ids followed by ``inner``, then the same followed by ``last``."""
    return np.array([f"{i}{end}" for end in (inner, last) for i in range(count)], object)


def _rows(values: np.ndarray, first: np.ndarray, kind: str) -> list[bytes]:
    values = values.astype(kind)
    return [values[i:j].tobytes() for i, j in zip(first[:-1].tolist(), first[1:].tolist())]


def align_tokens(documents: DataFrame, ranks: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every text by a byte-level BPE (``a``, given a leading space)
    and a sentencepiece model (``b``, which adds one itself), with their groups.

    Returns ``doc_id``, ``a_ids`` and ``b_ids`` (packed as little-endian
    unsigned integers, of 16 bits if both vocabularies fit, else of 32),
    ``a_ends`` and ``b_ends`` (a byte per token: 1 if its group ends there, else
    0), ``n_groups``, ``n_links`` (pairs of tokens that share a group) and
    ``groups_sha256``, a digest of the groups written as ``a1,a2|b1;a3|b2,b3``.
    Strings of special tokens are ordinary text.  A null or empty text, or one
    that the tokens do not spell byte for byte, has no tokens and an empty
    digest.  Rows with equal ids or texts are aligned each for itself.
    """

    def align(texts: pa.Array) -> dict[str, object]:
        encoder, other = text_encoder(ranks), _pieces(pieces)
        a_bytes = load(ranks)
        a_size = np.diff(a_bytes.token_starts)
        own = [t or "" for t in texts.to_pylist()]
        a_ids, b_ids = [], []
        for words, b in zip(own, other.model.encode(own, num_threads=1)):
            a, raw = encoder.encode(" " + words), (" " + words).encode()
            spelled = words and a_size[a].sum() == len(raw) and b"".join(map(other.bytes.__getitem__, b)) == raw
            a_ids.append(a if spelled else a[:0])
            b_ids.append(np.array(b if spelled else [], np.int64))
        a_first, b_first = (np.cumsum([0, *map(len, ids)]) for ids in (a_ids, b_ids))
        a, b = np.concatenate([*a_ids, np.zeros(0, np.int64)]).astype(np.int64), np.concatenate([*b_ids, np.zeros(0, np.int64)])
        # All texts of the slice lie one after another, and each ends in a shared cut.
        a_cut, b_cut = common_ends(np.cumsum(a_size[a]), np.cumsum(other.size[b]), a_first, b_first)
        a_sizes, b_sizes = np.diff(a_cut, prepend=-1), np.diff(b_cut, prepend=-1)
        first = np.searchsorted(a_cut, a_first)
        links = np.concatenate(([0], np.cumsum(a_sizes * b_sizes)))[first]

        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[a_cut], b_last[b_cut] = 1, 1
        written = np.empty(len(a) + len(b), object)
        written[np.arange(len(a)) + np.repeat(b_cut + 1 - b_sizes, a_sizes)] = _names(len(a_size), ",", "|")[a + a_last * len(a_size)]
        written[np.arange(len(b)) + np.repeat(a_cut + 1, b_sizes)] = _names(len(other.size), ",", ";")[b + b_last * len(other.size)]
        written, at = written.tolist(), (a_first + b_first).tolist()
        digests = [hashlib.sha256("".join(written[i:j])[:-1].encode()).hexdigest() if j > i else "" for i, j in zip(at, at[1:])]
        kind = "<u2" if max(len(a_size), len(other.size)) <= 1 << 16 else "<u4"
        return {"a_ids": _rows(a, a_first, kind), "b_ids": _rows(b, b_first, kind), "a_ends": _rows(a_last, a_first, "u1"),
                "b_ends": _rows(b_last, b_first, "u1"), "n_groups": np.diff(first), "n_links": np.diff(links),
                "groups_sha256": digests}

    return with_text_columns(text_rows(documents, key, text), align,
                             "a_ids binary, b_ids binary, a_ends binary, b_ends binary, n_groups long, n_links long, "
                             "groups_sha256 string", slice_bytes=SLICE_BYTES).drop("text")


def _linked(rows: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row number, ``a`` id, ``b`` id and linked occurrences of the distinct
    pairs of every group, in blocks; a row's pairs of one ``a`` id share a block."""

    def tokens(ids: str, ends: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct ids of each group (its number times 2**32 plus the id), how often each stands there, and all ends."""
        last = np.frombuffer(b"".join(rows.column(ends).to_pylist()), np.uint8)
        packed = b"".join(rows.column(ids).to_pylist())
        own = np.frombuffer(packed, f"<u{len(packed) // max(1, len(last)) or 2}").astype(np.int64)
        return *np.unique(np.cumsum(last, dtype=np.int64) - last << 32 | own, return_counts=True), last

    a, a_times, a_ends = tokens("a_ids", "a_ends")
    b, b_times, _ = tokens("b_ids", "b_ends")
    owner = np.repeat(np.arange(rows.num_rows), np.asarray(pc.binary_length(rows.column("a_ends"))))[a_ends == 1]
    first = np.searchsorted(b >> 32, np.arange(len(owner) + 1))
    width = np.diff(first)[a >> 32]
    blocks = max(1, -(-int(width.sum()) // BLOCK))
    for block in range(blocks):
        some = np.flatnonzero((a & _LOW) % blocks == block)
        ends = np.cumsum(width[some])
        left = np.repeat(some, width[some])
        right = np.repeat(first[a[some] >> 32] - (ends - width[some]), width[some]) + np.arange(len(left))
        yield owner[a[left] >> 32], a[left] & _LOW, b[right] & _LOW, a_times[left] * b_times[right]


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` (an ``a`` id times 2**32, plus a ``b`` id) and ``docs``, the
    number of documents that hold the two ids linked."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            pair, docs = np.unique(np.concatenate([*held, np.zeros(0, np.int64)]), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(pair), pa.array(docs)], names=["pair", "docs"])

        for batch in batches:
            for rows in text_slices(batch, "a_ids", SLICE_BYTES):
                for row, a, b, _ in _linked(rows):
                    most = int(b.max(initial=0)) + 1, int(a.max(initial=0)) + 1
                    each = np.unique((row * most[1] + a) * most[0] + b)
                    held.append(each // most[0] % most[1] << 32 | each % most[0])
                    if sum(map(len, held)) > BLOCK:
                        yield counted()
        yield counted()

    return (aligned.select("a_ids", "b_ids", "a_ends", "b_ends").mapInArrow(count, "pair long, docs long")
            .groupBy("pair").agg(F.sum("docs").alias("docs")))


def link_strengths(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Rate the links of every document by their pairs' counts.

    ``aligned`` is a stored table with a unique ``row`` per document.  Returns
    ``row``, ``n_best`` (links whose pair is, among all pairs of its ``a`` id,
    in the most documents, ties included) and ``count_sum`` (over all links).
    """
    spark = aligned.sparkSession
    a_id = F.shiftright("pair", 32)
    top = stored(counts.groupBy(a_id.alias("a")).agg(F.max("docs").alias("most")), "best-counts")  # one row an id
    by_size = counts.groupBy(F.floor(F.log2("docs")).cast("int").alias("bits")).count().orderBy(F.desc("bits")).collect()
    least, sent = 1 << 62, 0
    for bits, n in by_size:
        sent += n
        if sent > BROADCAST_PAIRS:
            break
        least = 1 << bits
    frequent = counts.where(F.col("docs") >= least).toArrow()
    order = np.argsort(np.asarray(frequent["pair"]))
    best = top.toArrow()
    most = np.zeros(max(np.asarray(best["a"]), default=0) + 1, np.int64)
    most[np.asarray(best["a"])] = np.asarray(best["most"])
    known = spark.sparkContext.broadcast((np.append(np.asarray(frequent["pair"])[order], -1),
                                          np.append(np.asarray(frequent["docs"])[order], 0), most))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, docs, most = known.value
        for batch in batches:
            for rows in text_slices(batch, "a_ids", SLICE_BYTES):
                total, best = np.zeros((2, rows.num_rows), np.int64)
                rare = []
                for row, a, b, times in _linked(rows):
                    pair = a << 32 | b
                    at = np.searchsorted(pairs[:-1], pair)
                    hit = pairs[at] == pair
                    count = np.where(hit, docs[at], 0)
                    np.add.at(total, row, count * times)
                    np.add.at(best, row, np.where(hit & (count == most[a]), times, 0))
                    rare.append((row[~hit], pair[~hit], times[~hit]))
                number = rows.column("row")
                nothing = pa.nulls(rows.num_rows, pa.int64())
                yield pa.RecordBatch.from_arrays([number, pa.array(best), pa.array(total), nothing, nothing], names=names)
                row, pair, times = map(np.concatenate, zip(*rare))
                nothing = pa.nulls(len(row), pa.int64())
                yield pa.RecordBatch.from_arrays([number.take(pa.array(row)), nothing, nothing, pa.array(pair), pa.array(times)],
                                                 names=names)

    names = ["row", "n_best", "count_sum", "pair", "times"]
    rated = stored(aligned.select("row", "a_ids", "b_ids", "a_ends", "b_ends")
                   .mapInArrow(rate, ", ".join(f"{n} long" for n in names)), "link-strengths")
    rare = (rated.where("pair IS NOT NULL").select("row", "pair", "times")
            .join(counts.where(F.col("docs") < least), "pair").withColumn("a", a_id).join(F.broadcast(top), "a")
            .select("row", F.when(F.col("docs") == F.col("most"), F.col("times")).otherwise(0).alias("n_best"),
                    (F.col("docs") * F.col("times")).alias("count_sum")))
    return (rated.where("pair IS NULL").select("row", "n_best", "count_sum").unionByName(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def aligned_corpus(documents: DataFrame, ranks: str, pieces: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How well every document's tokens align: ``doc_id``, ``n_a``, ``n_b``
    (its tokens), ``n_groups``, ``n_links`` and ``groups_sha256`` of
    ``align_tokens``, and ``n_best`` and ``count_sum`` of ``link_strengths``."""
    aligned = stored(align_tokens(documents, ranks, pieces, key, text)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned-tokens", "zstd")
    counts = stored(pair_counts(aligned), "pair-counts")
    figures = aligned.select("row", "doc_id", F.length("a_ends").cast("long").alias("n_a"), F.length("b_ends").cast("long").alias("n_b"),
                             "n_groups", "n_links", "groups_sha256")
    return figures.join(link_strengths(aligned, counts), "row").drop("row")

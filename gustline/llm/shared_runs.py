"""Find runs of words that stand in a corpus more than once, wherever lines end.

Each run of a fixed length is named by the smallest hash among the shorter runs
in it, so equal runs have equal names and neighbours mostly share theirs.  Only
runs whose name occurs twice are grouped by their whole content, and nothing is
compared in pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gustline.llm.bit_join import rows_with_keys
from gustline.llm.scratch import stored
from gustline.llm.text_map import raw_texts, text_slices
from gustline.llm.word_hash import Words, mix, split_words

#: Size of the bitmap of names met twice.  A full one only lets more runs through to the exact grouping.
NAME_BITS = 1 << 26
_LEFT, _RIGHT = mix(np.arange(2001, 2003, dtype=np.uint64)) | np.uint64(1)


def _folded(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """``join`` over each run of ``size`` values, by doubling; parts may overlap."""
    done = 1
    while done < size and len(values):
        step = min(done, size - done)
        values = join(values[:-step], values[step:])
        done += step
    return values


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive values, of any size."""
    return _folded(hashes, size, lambda a, b: mix(a * _LEFT + b * _RIGHT))


def characters_before(data: np.ndarray) -> np.ndarray:
    """Number of characters that start before each byte of UTF-8 data."""
    return np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))


def _short(size: int) -> int:
    return max(1, size // 2)


def _names(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the shorter runs; for each run of ``size`` words its name and
    whether it lies in one text."""
    short = run_hashes(found.hash, _short(size))
    text = np.repeat(np.arange(len(found.counts)), found.counts)
    return short, _folded(short, size - _short(size) + 1, np.minimum), text[:len(text) - size + 1] == text[size - 1:]


def _names_met_twice(docs: DataFrame, size: int) -> np.ndarray:
    """Bitmap of the names that stand at two places or more."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                found = split_words([t.lower() for t in raw_texts(rows.column("text"))])
                if len(found.hash) < size:
                    continue
                short, names, whole = _names(found, size)
                reach = size - _short(size)
                most = _folded(np.pad(np.where(whole, names, np.uint64(0)), reach), reach + 1, np.maximum)
                yield pa.RecordBatch.from_arrays([pa.array(short[short == most].view(np.int64))], names=["name"])

    twice = docs.select("text").mapInArrow(name, "name long").groupBy("name").count().where("count > 1")
    words = (twice.select(F.col("name").bitwiseAND(F.lit(NAME_BITS - 1)).alias("bit"))
             .groupBy(F.expr("shiftright(bit, 6)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 AS int)))").alias("bits"))).toArrow()
    bitmap = np.zeros(NAME_BITS // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _runs(docs: DataFrame, gone: DataFrame, size: int) -> DataFrame:
    """``run`` (hash of its words), ``at`` (its first word), ``start`` and ``end``
    (characters) with their lines, of each run that may stand elsewhere too.
    Runs that touch a line listed in ``gone`` are left out."""
    shared = docs.sparkSession.sparkContext.broadcast(_names_met_twice(docs, size))
    lists = gone.groupBy(F.col("doc_id").alias("id"), F.col("text_id").alias("hash")).agg(F.collect_set("line").alias("gone"))
    docs = (docs.join(lists, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_id") == F.col("hash")), "left")
            .select("doc_id", "text_id", "text", "gone"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                raw = [t.lower() for t in raw_texts(rows.column("text"))]
                found = split_words(raw)
                if len(found.hash) < size:
                    continue
                _, names, keep = _names(found, size)
                bit = names & np.uint64(NAME_BITS - 1)
                keep &= (shared.value[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                begin = np.cumsum([0, *(len(t) + 1 for t in raw)])
                lines = np.concatenate(([0], np.cumsum(found.data == 10)))
                passed = np.zeros(lines[-1] + 1, bool)
                for first, own in zip(lines[begin].tolist(), rows.column("gone").to_pylist()):
                    passed[[first + x for x in own or ()]] = True
                lost = np.concatenate(([0], np.cumsum(passed[lines[found.start]])))
                keep &= lost[size:] == lost[:-size]
                at = np.flatnonzero(keep)
                row = np.searchsorted(found.first, at, "right") - 1
                chars = characters_before(found.data)
                yield pa.RecordBatch.from_arrays(
                    [*rows.select(["doc_id", "text_id"]).take(pa.array(row)).columns,
                     pa.array(run_hashes(found.hash, size)[at].view(np.int64)),
                     *(pa.array(x.astype(np.int32)) for x in (
                         at - found.first[row], chars[found.start[at]] - chars[begin[row]],
                         chars[found.end[at + size - 1]] - chars[begin[row]],
                         lines[found.start[at]] - lines[begin[row]], lines[found.end[at + size - 1]] - lines[begin[row]]))],
                    names=["doc_id", "text_id", "run", "at", "start", "end", "line", "last_line"])

    schema = docs.select("doc_id", "text_id", F.col("text_id").alias("run"),
                         *(F.lit(0).alias(c) for c in ("at", "start", "end", "line", "last_line"))).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(find, schema)


def _outside(spans: list, taken: list) -> list[tuple]:
    """The parts of ``spans`` that lie outside ``taken``, both in order."""
    out, k = [], 0
    for low, high, *rest in spans:
        while k < len(taken) and taken[k][1] <= low:
            k += 1
        at = k
        while at < len(taken) and taken[at][0] < high:
            if taken[at][0][0] > low[0]:
                out.append((low, taken[at][0], *rest))
            low = max(low, taken[at][1])
            at += 1
        if low[0] < high[0]:
            out.append((low, high, *rest))
    return out


def _extend(spans: list[list], low: tuple, high: tuple) -> None:
    """Add a span that starts no earlier than the last one, joined to it if they touch."""
    if spans and low[0] <= spans[-1][1][0]:
        spans[-1][1] = high
    else:
        spans.append([low, high])


def spare_spans(runs: list[Row], size: int) -> list[tuple]:
    """Join the runs of one document that stand earlier elsewhere into spans,
    less the words of runs whose first place is here.

    Where such words would keep a repeated run whole, that run goes all the
    same: its words stand at its first place.
    """
    spans, stay, repeats, reach = [], [], [], (0, 0, 0)  # an edge is a word, a character and a line
    for r in sorted(runs, key=lambda r: r.at):
        low, high = (r.at, r.start, r.line), (r.at + size, r.end, r.last_line)
        if r.first:
            _extend(stay, low, high)
            continue
        repeats.append((low, high))
        low = max(low, reach)
        if spans and low == spans[-1][1] and r.kept_doc_id == spans[-1][2]:
            spans[-1][1] = high
        else:
            spans.append([low, high, r.kept_doc_id, r.kept_line])
        reach = high
    covered, k = [], 0
    for low, high in repeats:
        while k < len(stay) and stay[k][1][0] < high[0]:
            k += 1
        if k < len(stay) and stay[k][0][0] <= low[0]:
            _extend(covered, low, high)
    return [(low[2], low[1], high[1], high[0] - low[0], *kept)
            for low, high, *kept in _outside(spans, _outside(stay, covered))]


def repeated_runs(docs: DataFrame, gone: DataFrame, size: int) -> DataFrame:
    """Spans of words in which every run of ``size`` words stands earlier, too.

    ``docs`` has ``doc_id``, ``text_id`` and ``text``; the lines listed in
    ``gone`` are passed over.  When all spans are cut out, no repeated run stands
    twice, and each of its words is still there.  The run itself stays whole at
    its first place, unless a run that stands still earlier lies across it.
    """
    runs = stored(_runs(docs, gone, size), "runs")
    # Most runs stand once: counting hashes alone tells which rows are worth moving.
    twice = stored(runs.groupBy("run").count().where("count > 1").select("run"), "runs-met-twice")
    runs = stored(rows_with_keys(runs, twice, "run"), "repeated-runs")
    place = F.struct("doc_id", "text_id", "at", "line")
    met = runs.groupBy("run").agg(F.min(place).alias("kept"), F.max(place).alias("last")).where("kept <> last")
    one = F.struct("at", "start", "end", "line", "last_line", place.eqNullSafe(F.col("kept")).alias("first"),
                   F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line"))
    owned = runs.join(met.drop("last"), "run").groupBy("doc_id", "text_id").agg(F.collect_list(one).alias("runs"))
    kind = runs.select("line", "start", "end", F.col("at").alias("n_words"), F.col("doc_id").alias("kept_doc_id"),
                       F.col("line").alias("kept_line")).schema
    spans = F.udf(lambda runs: spare_spans(runs, size), ArrayType(kind))
    return (owned.where(F.exists("runs", lambda r: ~r["first"]))
            .select("doc_id", "text_id", F.explode(spans("runs")).alias("span")).select("doc_id", "text_id", "span.*"))

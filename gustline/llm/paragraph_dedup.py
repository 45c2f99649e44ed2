"""Find passages that repeat across documents, and remove all but the first.

A paragraph is a line; it repeats a similar one.  In what remains, runs of words
repeat equal ones, wherever their lines end.

Equal paragraphs are grouped by a hash of their
words.  The distinct ones get MinHash signatures of their word shingles, cut
into bands.  All that collide with another in a band go to the exact similarity
join, which finds every group of linked paragraphs without pairing all members
of a crowded band; connected components decide what stays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.bit_join import rows_with_keys
from gustline.llm.scratch import stored
from gustline.llm.shared_runs import characters_before, repeated_runs
from gustline.llm.shingle_join import jaccard_components
from gustline.llm.text_map import raw_texts, text_slices
from gustline.llm.word_hash import mix, split_words, windows

#: A pair of similarity s collides with probability 1 - (1 - s**ROWS)**BANDS: 99.7 % at 0.8.
BANDS, ROWS = 8, 3
MIN_WORDS = 50
_TURNS = [mix(np.arange(k * 2 + 1, k * 2 + 3, dtype=np.uint64)) for k in range(BANDS * ROWS)]


def _paragraphs(docs: DataFrame, words: int, min_words: int) -> DataFrame:
    """``doc_id``, ``text_id``, ``line``, ``start``, ``end``, ``n_words``, ``digest`` and ``bands``
    of every line of at least ``min_words`` words."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                lines = [t.lower().split(b"\n") for t in raw_texts(rows.column("text"))]
                counts = np.array([len(x) for x in lines])
                found = split_words([line for x in lines for line in x])
                at = np.flatnonzero(found.counts >= max(min_words, words))
                if not len(at):
                    continue
                runs = windows(found.hash, words)
                first, last = found.first[at], found.first[at + 1] - words + 1
                size = last - first
                starts = np.cumsum(size) - size
                runs = runs[np.repeat(first - starts, size) + np.arange(size.sum())]
                bands = []
                for b in range(BANDS):
                    band = np.full(len(at), b, np.uint64)
                    for turn, shift in _TURNS[b * ROWS:(b + 1) * ROWS]:
                        hashed = (runs ^ shift) * (turn | np.uint64(1))
                        band = mix(band + np.minimum.reduceat(hashed ^ (hashed >> np.uint64(32)), starts))
                    bands.append(band)
                digest = np.add.reduceat(mix(runs + np.arange(len(runs), dtype=np.uint64)
                                             - np.repeat(starts, size).astype(np.uint64)), starts)
                row = np.repeat(np.arange(len(lines)), counts)[at]
                line = (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))[at]
                chars = characters_before(found.data)
                edge = np.cumsum([0, *(len(x) + 1 for own in lines for x in own)])
                start = chars[edge[at]] - chars[edge[at - line]]
                end = start + chars[edge[at + 1] - 1] - chars[edge[at]]
                yield pa.RecordBatch.from_arrays(
                    [*rows.select(["doc_id", "text_id"]).take(pa.array(row)).columns,
                     *(pa.array(x.astype(np.int32)) for x in (line, start, end)), pa.array(found.counts[at].astype(np.int32)),
                     pa.array(digest.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1, dtype=np.int32) * BANDS),
                                              pa.array(np.stack(bands, 1).ravel().view(np.int64)))],
                    names=["doc_id", "text_id", "line", "start", "end", "n_words", "digest", "bands"])

    schema = docs.select("doc_id", "text_id").withColumns({
        "line": F.lit(0), "start": F.lit(0), "end": F.lit(0), "n_words": F.lit(0), "digest": F.lit(0).cast("long"),
        "bands": F.array(F.lit(0).cast("long"))}).schema
    for field in schema:
        field.nullable = True
    return docs.mapInArrow(find, schema)


def repeated_paragraphs(documents: DataFrame, words: int = 5, percent: int = 80, min_words: int = MIN_WORDS,
                        key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage that repeats an earlier one: ``doc_id``,
    ``text_id`` (hash of the document's text), ``line`` (from 0), ``start`` and
    ``end`` (characters of the text, from 0), ``n_words``, and ``kept_doc_id``
    and ``kept_line`` of the copy that stays (that of the smallest id).
    Documents that share nothing do not appear.

    A passage is a whole line similar to another, or a span in which each run of
    ``min_words`` words equals another but for A-Z and white space.  Anything
    under ``min_words`` words, null and empty texts repeat nothing.  Rows that
    agree in id and text are one document.
    """
    docs = documents.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text"))
    found = stored(_paragraphs(docs, words, min_words), "paragraphs")
    place = F.struct("doc_id", "text_id", "line")
    distinct = stored(found.groupBy("digest").agg(F.min(place).alias("place"), F.min("bands").alias("bands")), "distinct")

    bands = distinct.select("digest", F.explode("bands").alias("band"))
    met = bands.groupBy("band").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high")
    alike = rows_with_keys(bands, stored(met.select("band"), "bands"), "band").select("digest").distinct()

    wanted = (alike.join(distinct.select("digest", "place"), "digest")
              .groupBy("place.doc_id", "place.text_id")
              .agg(F.collect_list(F.struct("digest", "place.line")).alias("lines")))
    lines = rows_with_keys(docs, stored(wanted, "wanted-lines"), "doc_id", "text_id").dropDuplicates(["doc_id", "text_id"])
    lines = lines.select(F.split("text", "\n").alias("parts"), F.explode("lines").alias("at"))
    lines = stored(lines.select("at.digest", F.get("parts", F.col("at.line")).alias("text")), "alike-lines")
    groups = (jaccard_components(lines, words, percent, key="digest")
              .select(F.col("doc_id").alias("digest"), F.col("component_id").alias("component")))

    named = (distinct.select("digest", "place").join(groups, "digest", "left")
             .withColumn("component", F.coalesce("component", "digest")))
    kept = named.groupBy("component").agg(F.min("place").alias("kept"))
    kept = stored(named.join(kept, "component").select("digest", "kept"), "kept")
    lines = stored(found.join(kept, "digest").where(~place.eqNullSafe(F.col("kept")))
                   .select("doc_id", "text_id", "line", "start", "end", "n_words",
                           F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line")), "repeated-lines")
    return lines.unionByName(repeated_runs(docs, lines, min_words))


def _without(text: str, cuts: Iterable[tuple[int, int]]) -> str:
    """The text less the given spans.  Lines left blank by a cut go, and one
    space stands for a cut within a line."""
    out, at, cuts = [], 0, sorted(cuts)
    for line in text.split("\n"):
        end = at + len(line)
        own = [(max(a, at) - at, min(b, end) - at) for a, b in cuts if a < end and b > at]
        if own:
            edges = [0, *(x for cut in own for x in cut), len(line)]
            parts = [line[a:b] for a, b in zip(edges[::2], edges[1::2])]
            line = " ".join(p for p in (parts[0].rstrip(), *(p.strip() for p in parts[1:-1]), parts[-1].lstrip()) if p)
        if line or not own:
            out.append(line)
        at = end + 1
    return "\n".join(out)


def without_paragraphs(documents: DataFrame, repeats: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with all their columns, less the passages listed in ``repeats``."""
    cuts = (repeats.groupBy(F.col("doc_id").alias("__id"), F.col("text_id").alias("__text"))
            .agg(F.collect_set(F.struct("start", "end")).alias("__cuts")))
    rest = F.udf(lambda own, cuts: own if own is None or not cuts else _without(own, cuts), "string")
    return (documents.join(cuts, F.col(key).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__text")), "left")
            .withColumn(text, rest(text, "__cuts")).drop("__id", "__text", "__cuts"))

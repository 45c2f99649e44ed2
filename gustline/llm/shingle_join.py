"""Exact self-join of documents on the Jaccard similarity of word shingles.

The join reads set relations to skip work:

* Every set lists only its rarest shingles (a prefix long enough that two
  linked sets always share one).  The index keeps lists held by at least two
  different sets, with set size and position.  Entries that can link with no
  other of their list are dropped, and whole blocks of a list whose sizes or
  positions rule a link out are never paired.
* Within a list, each set is first compared with a few leaders.  The answers of
  sets highly similar to a leader follow from the leader's: sets linked
  through it need no further comparison, and the known distances bound, by the
  triangle inequality, which of the remaining pairs can link at all.

The result is exact: only pairs that cannot link, or that are known to be in
one component, are left out, and every link used is verified on whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.bit_join import rows_with_keys
from gustline.llm.components import connected_components
from gustline.llm.scratch import stored
from gustline.llm.text_map import raw_texts, text_rows, text_slices, with_text_columns
from gustline.llm.word_hash import mix, shingle_sets, split_words

#: At most so many frequent shingles are sorted behind all others.
FREQUENT_SHINGLES = 1 << 20
#: Shingles are counted in runs of about this many before Spark sums them up.
COUNT_RUN = 4_000_000
#: Bits of a set's short parity sketch: bit i is whether an odd number of its shingles fall on i.
#: The long one has as many bits as the set has shingles, rounded up to a power of two.
SKETCH_BITS = 512
#: Leaders that each set is compared with first.
LEADERS = 3


def word_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Shingle sets of the texts with A-Z lower-cased."""
    return shingle_sets(split_words([t.lower() for t in raw_texts(texts)]), words)


def _set_id(shingles: np.ndarray) -> int | None:
    if len(shingles) == 0:
        return None
    return int((mix(shingles + np.uint64(len(shingles)))).sum(dtype=np.uint64).view(np.int64))


def _sketch(shingles: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _long_sketch(shingles: np.ndarray) -> np.ndarray:
    return _sketch(shingles, max(SKETCH_BITS, 1 << (len(shingles) - 1).bit_length()))


def shingle_profile(docs: DataFrame, words: int = 5) -> DataFrame:
    """``n_shingles``, ``set_id`` (equal for equal sets, null for a document
    without words) and both sketches of every document, in place of its text."""

    def profile(texts: pa.Array) -> dict[str, object]:
        sets = word_sets(texts, words)
        return {"n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_id": pa.array([_set_id(s) for s in sets], pa.int64()),
                "sketch": [_sketch(s) for s in sets],
                "long_sketch": [_long_sketch(s) if len(s) else None for s in sets]}

    return with_text_columns(docs, profile, "n_shingles long, set_id long, sketch array<long>, "
                                            "long_sketch array<long>").drop("text")


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, in sorted order, and their rough counts.

    Every document is counted; a shingle met only once in a run of documents
    is left out there.  The counts only order the shingles, so they
    bear on speed and not on the result.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def flush() -> pa.RecordBatch:
            found, times = np.unique(np.concatenate(held), return_counts=True)
            many = times >= 2
            return pa.RecordBatch.from_arrays(
                [pa.array(found[many].view(np.int64)), pa.array(times[many].astype(np.int64))],
                names=["shingle", "n"])

        for batch in batches:
            for rows in text_slices(batch):
                sets = word_sets(rows.column("text"), words)
                held.extend(sets)
                size += sum(map(len, sets))
                if size >= COUNT_RUN:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    counts = stored(docs.select("text").mapInArrow(count, "shingle long, n long")
                    .groupBy("shingle").agg(F.sum("n").alias("n")), "shingle-counts")
    levels = counts.groupBy(F.ceil(F.log2("n") * 4).alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, None
    for row in levels:  # whole levels of frequency, as many as the bound allows
        total += row["count"]
        if total > FREQUENT_SHINGLES:
            break
        least = row["level"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    top = counts.where(F.ceil(F.log2("n") * 4) >= least).toArrow()
    shingle = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingle)
    return shingle[order], top["n"].to_numpy()[order]


def _prefixes(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """The index entries of every distinct set: its rarest shingles, with the
    set's size and the shingle's position in the common order."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(frequent_shingles(docs, words))

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maybe = np.zeros(1 << 22, bool)
        maybe[(shared.value[0] >> np.uint64(42)).astype(np.int64)] = True
        seen: set[int] = set()
        for batch in batches:
            for rows in text_slices(batch):
                ids, sizes, parts = [], [], []
                for s in word_sets(rows.column("text"), words):
                    name = _set_id(s)
                    if name is None or name in seen:
                        continue
                    seen.add(name)
                    ids.append(name)
                    sizes.append(len(s))
                    parts.append(rarest(s, len(s) - -(-len(s) * percent // 100) + 1, maybe, *shared.value))
                if not ids:
                    continue
                length = np.array([len(p) for p in parts])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(parts).view(np.int64)),
                     pa.array(np.repeat(np.array(ids, np.int64), length)),
                     pa.array(np.repeat(np.array(sizes, np.int32), length)),
                     pa.array((np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length))
                              .astype(np.int32))],
                    names=["shingle", "set_id", "n", "position"])

    return docs.select("text").mapInArrow(entries, "shingle long, set_id long, n int, position int")


def rarest(s: np.ndarray, count: int, maybe: np.ndarray, frequent: np.ndarray, times: np.ndarray) -> np.ndarray:
    """The first ``count`` shingles of a sorted set in the common order:
    infrequent ones by value, then frequent ones from rare to common.
    ``maybe`` marks the leading bits that frequent shingles have."""
    hit = np.flatnonzero(maybe[(s >> np.uint64(42)).astype(np.int64)])
    if len(hit) and len(frequent):
        at = np.minimum(np.searchsorted(frequent, s[hit]), len(frequent) - 1)
        known = frequent[at] == s[hit]
        late, at = hit[known], at[known]
        s = np.concatenate((np.delete(s, late), s[late[np.lexsort((s[late], times[at]))]]))
    return s[:count]


def _shared_lists(entries: DataFrame) -> DataFrame:
    """Only the entries of shingles that at least two different sets list."""

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = None, None  # the last entry, whose successor is not known yet; the list seen before it
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            key, name = rows["shingle"].to_numpy(), rows["set_id"].to_numpy()
            fresh = np.ones(len(key), bool)
            fresh[1:] = (key[1:] != key[:-1]) | (name[1:] != name[:-1])
            rows, key = rows.filter(pa.array(fresh)), key[fresh]
            keep = np.zeros(len(key), bool)
            same = key[1:] == key[:-1]
            keep[1:] |= same
            keep[:-1] |= same
            keep[0] |= last is not None and key[0] == last
            out = rows.slice(0, len(key) - 1).filter(pa.array(keep[:-1]))
            yield from out.combine_chunks().to_batches()
            if len(key) > 1:
                last = key[-2]
            held = rows.slice(len(key) - 1).combine_chunks().to_batches()[0]
        if held is not None and last is not None and held["shingle"][0].as_py() == last:
            yield held

    return (entries.repartition("shingle").sortWithinPartitions("shingle", "set_id")
            .mapInArrow(shared, entries.schema))


def _can_link(percent: int, a: str = "a", b: str = "b") -> Column:
    """Whether two sets whose first common shingle lies at the given positions
    can reach the similarity: what follows it must suffice."""
    n = F.col(f"{a}.n") + F.col(f"{b}.n")
    most = F.least(F.col(f"{a}.n") - F.col(f"{a}.position"), F.col(f"{b}.n") - F.col(f"{b}.position"))
    return most * (100 + percent) >= n * percent


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of documents with the exact Jaccard similarity of their sets."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("s"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("t"))
    both = F.size(F.array_intersect("s", "t"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", both.alias("both"), (F.size("s") + F.size("t") - both).alias("either")))


def _compared_documents(docs: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """``compared`` for pairs of document ids, whose sets are read from the texts."""

    def shingles(texts: pa.Array) -> dict[str, object]:
        return {"shingles": [s.view(np.int64) for s in word_sets(texts, words)]}

    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = with_text_columns(rows_with_keys(docs.select("doc_id", "text"), ids, "doc_id"), shingles, "shingles array<long>")
    return compared(pairs, stored(sets.select(F.col("doc_id").alias("doc"), "shingles"), "whole-sets"))


def _linkable(lists: DataFrame, percent: int) -> DataFrame:
    """The index entries whose set can link with another one of their list, going
    by sizes and positions, with the number of entries the list ``held``.

    For a list of two, which most are, this is just what ``_can_link`` says.  In a
    longer one each entry is judged next to the smallest set there."""
    of_list = Window.partitionBy("shingle")
    rest = F.col("n") - F.col("position")
    known = {"held": F.count(F.lit(1)), "smallest": F.min("n"), "total": F.sum("n"), "shortest": F.min(rest)}
    two = F.col("shortest") * (100 + percent) >= F.col("total") * percent
    more = rest * (100 + percent) >= (F.col("n") + F.col("smallest")) * percent
    return (lists.withColumns({name: value.over(of_list) for name, value in known.items()})
            .where(F.when(F.col("held") == 2, two).otherwise(more)).drop("smallest", "total", "shortest"))


def _leaders(lists: DataFrame, percent: int) -> DataFrame:
    """Adds to each index entry leaders among the sets of similar size in its
    list: the one that shares most entries with other sets (the original of
    many edited copies, say), and some that any list of the same sets agrees on."""
    shared = lists.groupBy("doc").agg(F.sum("held").alias("weight"))
    block = Window.partitionBy("shingle", "level")
    rank = [F.col("weight"), *(F.xxhash64("doc", F.lit(k)) for k in range(LEADERS - 1))]
    lead = [F.max(F.struct(r.alias("rank"), "doc", "n", "position")).over(block) for r in rank]
    # Dealt out before the ranks are made, so that only the entries are shuffled.
    dealt = (lists.drop("held").join(shared, "doc").withColumn("level", F.floor(F.log("n") / -math.log(percent / 100)))
             .repartition("shingle", "level"))
    return dealt.withColumn("leads", F.array(*lead)).drop("weight", "level")


def _sketches_allow(percent: int, size: str) -> Column:
    """Whether two sets can be similar by their short sketches: each bit in
    which these differ stands for at least one shingle that only one set has."""
    differ = sum((F.bit_count(F.get("a.sketch", F.lit(i)).bitwiseXOR(F.get("b.sketch", F.lit(i))))
                  for i in range(SKETCH_BITS // 64)), F.lit(0))
    n = F.col(f"a.{size}") + F.col(f"b.{size}")
    return F.coalesce((n - differ) * (100 + percent) >= n * 2 * percent, F.lit(True))


def _differing_bits(s: Column, t: Column) -> Column:
    """Bits in which two long sketches differ.  One of twice the length is
    folded to the other's; null if the lengths are further apart."""
    size = F.least(F.size(s), F.size(t))

    def folded(x: Column) -> Column:
        halves = F.zip_with(F.slice(x, 1, size), F.slice(x, size + 1, size), lambda p, q: p.bitwiseXOR(q))
        return F.when(F.size(x) == size, x).when(F.size(x) == size * 2, halves)

    differ = F.zip_with(folded(s), folded(t), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(differ, F.lit(0), lambda total, x: total + x)


def _worth_comparing(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` that can be similar by their long sketches, so
    that whole sets are fetched for few others than similar ones."""
    left = sketches.select(F.col("doc").alias("a"), F.col("n").alias("m"), F.col("long_sketch").alias("s"))
    right = sketches.select(F.col("doc").alias("b"), "n", F.col("long_sketch").alias("t"))
    total = F.col("m") + F.col("n")
    can = (total - _differing_bits(F.col("s"), F.col("t"))) * (100 + percent) >= total * 2 * percent
    return pairs.join(left, "a").join(right, "b").where(F.coalesce(can, F.lit(True))).select("a", "b")


def _across(lists: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets of different components that may still link.

    Lists are cut into blocks of one component; blocks are paired and skipped
    by their sizes, positions and sketches before any of their entries are.
    The entries of a pair's smaller block are fetched first: next to one large
    component, many small ones would each fetch all of its entries.
    """
    held = Window.partitionBy("shingle")
    lists = stored(lists.withColumns({"first": F.min("component").over(held), "last": F.max("component").over(held)})
                   .where("first <> last").drop("first", "last"), "open-lists")
    blocks = (lists.groupBy("shingle", "component")
              .agg(F.min("n").alias("low"), F.max("n").alias("high"), F.max(F.col("n") - F.col("position")).alias("rest"),
                   F.when(F.min("doc") == F.max("doc"), F.min("doc")).alias("doc"),
                   F.struct(F.count(F.lit(1)), "component").alias("rank"))
              .join(sketches, "doc", "left"))
    a, b = blocks.alias("a"), blocks.alias("b")
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.rank") < F.col("b.rank"))
                 & (F.col("a.high") * 100 >= F.col("b.low") * percent)
                 & (F.col("b.high") * 100 >= F.col("a.low") * percent)
                 & (F.least("a.rest", "b.rest") * (100 + percent) >= (F.col("a.low") + F.col("b.low")) * percent)
                 & _sketches_allow(percent, "low"))
    met = met.select("a.shingle", F.col("a.component").alias("ca"), F.col("b.component").alias("cb"))
    entry = F.struct("doc", "n", "position", "leader", "far")
    a = lists.select("shingle", F.col("component").alias("ca"), entry.alias("a"))
    b = lists.select("shingle", F.col("component").alias("cb"), entry.alias("b"))
    near = ((F.col("a.leader") != F.col("b.leader")) | F.col("a.far").isNull() | F.col("b.far").isNull()
            | (F.abs(F.col("a.far") - F.col("b.far")) <= 1 - percent / 100 + 1e-9))
    return (met.join(a, ["shingle", "ca"]).join(b, ["shingle", "cb"]).where(_can_link(percent) & near)
            .select(F.least("a.doc", "b.doc").alias("a"), F.greatest("a.doc", "b.doc").alias("b")).distinct())


def one_per_component(documents: DataFrame, components: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose id names their component in the result of
    ``jaccard_components``, with all their columns; equal rows stay once."""
    name = F.col("component_id")
    gone = (components.where(name.isNotNull() & ~name.eqNullSafe(F.col("doc_id")))
            .select(F.col("doc_id").alias("__id"), F.col("text_id").alias("__text")).distinct())
    kept = documents.join(gone, F.col(key).eqNullSafe(F.col("__id")) & (F.xxhash64(text) == F.col("__text")), "left_anti")
    again = components.groupBy("doc_id", "text_id").count().where("count > 1")
    return kept if again.isEmpty() else kept.dropDuplicates([key, text])


def jaccard_components(documents: DataFrame, words: int = 5, percent: int = 80,
                       key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` hundredths and return ``doc_id``, ``n_shingles`` and
    ``component_id`` (smallest linked id, itself included), a row per document,
    with ``text_id``, a hash of its text, to tell rows of one id apart.

    Null and blank texts have no shingles and link with nothing.  Documents
    that repeat an id each get a row.  Rows without an id take part, but name
    no component while another row of theirs has an id.  Rows of one id share
    its links.
    """
    docs = text_rows(documents, key, text).withColumn("text_id", F.xxhash64("text"))
    profile = stored(shingle_profile(docs, words), "profile")
    sets = stored(profile.where("set_id is not null").groupBy("set_id")
                  .agg(F.min("doc_id").alias("doc"), F.min("n_shingles").alias("n"), F.min("sketch").alias("sketch"),
                       F.min("long_sketch").alias("long_sketch")).where("doc is not null"), "sets")
    one = F.count(F.lit(1)) == 1  # a repeated id has several sets, which no sketch tells apart
    sketches = sets.groupBy("doc").agg(*(F.when(one, F.min(c)).alias(c) for c in ("n", "sketch", "long_sketch")))
    names = sets.select("set_id", "doc")
    lists = _shared_lists(_prefixes(docs, words, percent)).join(names, "set_id").drop("set_id")
    lists = stored(_leaders(stored(_linkable(lists, percent), "lists"), percent), "led-lists")

    linked = F.col("both") * 100 >= F.col("either") * percent
    led = (lists.select(F.struct("doc", "n", "position").alias("a"), F.explode("leads").alias("b"))
           .where((F.col("a.doc") != F.col("b.doc")) & _can_link(percent))
           .select(F.col("a.doc").alias("a"), F.col("b.doc").alias("b")).distinct())
    answers = stored(_compared_documents(docs, stored(_worth_comparing(led, sketches, percent), "led"), words), "answers")
    groups = stored(connected_components(answers.where(linked).select("a", "b")), "groups")

    known = answers.select(F.col("a").alias("doc"), F.col("b").alias("leader"),
                           (1 - F.col("both") / F.col("either")).alias("far"))
    rest = (lists.select("shingle", "doc", "n", "position", F.col("leads")[0]["doc"].alias("leader"))
            .join(groups.withColumnRenamed("node", "doc"), "doc", "left")
            .join(known, ["doc", "leader"], "left")
            .withColumn("component", F.coalesce("component", "doc"))
            .withColumn("far", F.when(F.col("doc") == F.col("leader"), 0.0).otherwise(F.col("far"))))
    short = sketches.select("doc", "sketch")
    open_pairs = stored(_worth_comparing(_across(rest, short, percent), sketches, percent), "open-pairs")
    more = _compared_documents(docs, open_pairs, words).where(linked).select("a", "b")
    links = answers.where(linked).select("a", "b").unionByName(more)
    groups = stored(connected_components(links), "groups").withColumnRenamed("node", "doc")
    return (profile.join(names, "set_id", "left").join(groups, "doc", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc", "doc_id").alias("component_id"), "text_id"))

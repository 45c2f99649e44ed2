"""Each operator against a plain calculation, on odd rows and on empty tables."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import Row
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm import (byte_bpe, curve_packing, language_id, paragraph_dedup, quality_rules, sharding,
                          shared_runs, shingle_join, toxicity, url_filter, vector_dedup)

WORD = re.compile("[^\x20\x09-\x0d]+")


def components(nodes, links):
    """Smallest node reachable from each node."""
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def edited_texts(count=60, words=60, seed=3):
    """Made-up texts: some are copies of others with a few words replaced."""
    pick, out = np.random.default_rng(seed), []
    for i in range(count):
        own = [f"w{x}" for x in pick.integers(0, 5000, words)]
        if i % 2:
            own = out[pick.integers(0, len(out))].split()
            for at in pick.integers(0, len(own), pick.integers(0, 4)):
                own[at] = f"new{pick.integers(0, 999)}"
        out.append(" ".join(own))
    return out


def test_jaccard_components_equal_brute_force(spark):
    texts = edited_texts()
    sets = [frozenset(tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.jaccard_components(docs).collect()}
    low = components(range(len(texts)), links)
    assert got == {i: (len(s), low[i]) for i, s in enumerate(sets)}
    assert len(links) > 10


def test_index_entries_that_cannot_link_are_dropped(spark):
    """A list of two sets that meet too late, and one of three whose last meets the others too late."""
    lists = [(1, 10, 100, 0), (1, 11, 100, 0), (2, 10, 100, 15), (2, 12, 100, 15),
             (3, 10, 100, 0), (3, 13, 100, 0), (3, 14, 100, 18)]
    kept = shingle_join._linkable(spark.createDataFrame(lists, "shingle long, doc long, n int, position int"), 80)
    assert sorted((r.shingle, r.doc, r.held) for r in kept.collect()) == [(1, 10, 2), (1, 11, 2), (3, 10, 3), (3, 13, 3)]


def test_vector_components_equal_brute_force(spark):
    pick = np.random.default_rng(5)
    rows = pick.normal(size=(300, 16))
    rows[150:] = rows[:150] + pick.normal(size=(150, 16)) * pick.choice([0.02, 0.1, 0.3], (150, 1))
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    odd = [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [1.0])]
    data = spark.createDataFrame([*((i, r.tolist()) for i, r in enumerate(rows)), *odd], "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in vector_dedup.vector_components(data).collect()}
    low = components(range(300), np.argwhere(near).tolist())
    assert len(got) == 304 and all(got[i].n_links == 0 and got[i].kept for i, _ in odd)
    assert sum(got[i].n_links for i in range(300)) >= 0.9 * near.sum()
    assert all(got[i].n_links <= near[i].sum() for i in range(300))
    assert np.mean([got[i].component_id == low[i] for i in range(300)]) >= 0.9


@pytest.mark.parametrize("sampled", [True, False])
def test_vectors_of_every_length_are_linked(spark, monkeypatch, sampled):
    """Also those of lengths that the sample lacks; lengths 3 and 259 share a cell then."""
    if not sampled:
        monkeypatch.setattr(vector_dedup, "SAMPLE", 1)
    ones = lambda n, last=1.0: [1.0] * (n - 1) + [last]
    rows = [ones(259), ones(259, 1.5), ones(3), ones(3), ones(3, -1.0), ones(40), ones(39), [], [2.0], [7.0], [-1.0]]
    data = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_dedup.vector_components(data).collect()}
    pairs = {0: 0, 1: 0, 2: 2, 3: 2, 8: 8, 9: 8}
    assert got == {i: (int(i in pairs), pairs.get(i, i)) for i in range(len(rows))}


def test_vectors_that_vary_in_few_directions(spark):
    """64 dimensions, but near vectors differ in only eight of them."""
    pick = np.random.default_rng(8)
    base = pick.normal(size=(1500, 8))
    base[500:] = base[:500].repeat(2, 0) + pick.normal(size=(1000, 8)) * 0.2
    rows = base @ np.linalg.qr(pick.normal(size=(64, 8)))[0].T
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum() - len(rows)
    data = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    found = lambda **how: vector_dedup.vector_components(data, **how).agg(F.sum("n_links")).first()[0]
    assert links > 1000 and found(exact=True) == links and found() >= 0.9 * links


def test_repeated_paragraphs_are_removed_once(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    near = passage.replace("p30", "other")
    docs = spark.createDataFrame([(1, f"own line\n{passage}"), (2, f"{near}\nkept"), (3, "short line\nshort line"), (4, None)],
                                 "doc_id long, text string")
    found = paragraph_dedup.repeated_paragraphs(docs)
    assert [(r.doc_id, r.line, r.kept_doc_id, r.kept_line) for r in found.collect()] == [(2, 0, 1, 1)]
    rest = {r.doc_id: r.text for r in paragraph_dedup.without_paragraphs(docs, found).collect()}
    assert rest == {1: f"own line\n{passage}", 2: "kept", 3: "short line\nshort line", 4: None}


def test_edited_copies_of_one_paragraph_are_all_found(spark):
    """Each copy is similar to the original, but to few of the other copies."""
    words = [f"p{i}" for i in range(56)]
    copies = [" ".join([*words[:5 + i % 46], f"new{i}", *words[6 + i % 46:]]) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate([" ".join(words), *copies])), "doc_id long, text string")
    found = paragraph_dedup.repeated_paragraphs(docs).collect()
    assert sorted((r.doc_id, r.kept_doc_id) for r in found) == [(i, 0) for i in range(1, 401)]


def test_repeated_runs_are_found_across_and_within_lines(spark):
    words = [f"pé{i}" for i in range(60)]
    own = [" ".join(f"{c}{i}" for i in range(30)) for c in "abcd"]
    loop = " ".join(f"loop{i % 15}" for i in range(75))
    texts = [f"{own[0]}\n{' '.join(words[:23])}\n{' '.join(words[23:])}", f"{own[1]} {' '.join(words).replace('p', 'P')} {own[2]}",
             f"ü {own[3]}\n{' '.join(words[:40])}\n{' '.join(words[40:])} end", " ".join(words[:49]), loop]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = paragraph_dedup.repeated_paragraphs(docs)
    spans = {r.doc_id: (texts[r.doc_id][r.start:r.end].lower().split(), r.n_words, r.kept_doc_id, r.kept_line) for r in found.collect()}
    assert spans == {1: (words, 60, 0, 1), 2: (words, 60, 0, 1), 4: (loop.split()[60:], 15, 4, 0)}
    rest = {r.doc_id: r.text for r in paragraph_dedup.without_paragraphs(docs, found).collect()}
    assert rest == {0: texts[0], 1: f"{own[1]} {own[2]}", 2: f"ü {own[3]}\nend", 3: texts[3], 4: " ".join(loop.split()[:60])}


def test_a_run_within_a_longer_shared_passage_stands_once(spark):
    """Runs around the inner one first stand in document 1 and cover all its words there."""
    passage = [f"p{i}" for i in range(54)]
    inner = " ".join(passage[2:52])
    texts = [f"a {inner} b", f"c {' '.join(passage)} d", f"e {' '.join(passage)} f"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    # other words on the same line, or the lines would count as similar
    docs = docs.withColumn("text", F.concat("text", *(F.concat(F.lit(f" x{i}-"), "doc_id") for i in range(40))))
    rest = {r.doc_id: " ".join(r.text.split()[:-40]) for r in
            paragraph_dedup.without_paragraphs(docs, paragraph_dedup.repeated_paragraphs(docs)).collect()}
    assert rest == {0: texts[0], 1: "c p0 p1 p52 p53 d", 2: "e f"}


@pytest.mark.parametrize("size", [3, 4])
def test_spare_spans_leave_every_run_once(size):
    """All runs of made-up documents over few words, against plain Python."""
    pick = np.random.default_rng(size)
    for _ in range(200):
        docs = [pick.integers(0, 3, pick.integers(0, 25)).tolist() for _ in range(4)]
        places = {}
        for d, words in enumerate(docs):
            for at in range(len(words) - size + 1):
                places.setdefault(tuple(words[at:at + size]), []).append((d, at))
        cut = [set() for _ in docs]
        for d, words in enumerate(docs):
            runs = [Row(at=at, start=2 * at, end=2 * (at + size) - 1, line=0, last_line=0, first=(d, at) == own[0],
                        kept_doc_id=own[0][0], kept_line=0) for own in places.values() if len(own) > 1 for e, at in own if e == d]
            for _, start, end, n_words, *_ in shared_runs.spare_spans(runs, size):
                span = range((start + 1) // 2, (end + 1) // 2)
                assert len(span) == n_words > 0 and not cut[d] & set(span)
                cut[d] |= set(span)
        for own in places.values():
            assert sum(not cut[d] & set(range(at, at + size)) for d, at in own) <= 1
        assert {w for words in docs for w in words} == {w for d, words in enumerate(docs) for i, w in enumerate(words) if i not in cut[d]}


@pytest.mark.parametrize("sizes,shards", [([5, 1, 1, 1, 5, 2], 3), ([9], 4), ([], 2), ([1] * 10, 4), ([3, 0, 8, 2, 2, 7], 2)])
def test_shard_cuts_are_minimax(sizes, shards):
    cuts = sharding.shard_cuts(sizes, shards)
    largest = lambda c: max(sum(sizes[a:b]) for a, b in zip([0, *c], [*c, len(sizes)]))
    best = min(largest(c) for c in combinations(sorted([*range(len(sizes) + 1)] * shards), shards - 1))
    assert len(cuts) == shards - 1 and cuts == sorted(cuts) and largest(cuts) == best


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    path = grid[np.argsort(curve_packing.hilbert_key(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_packing_keeps_every_token(spark, odd_docs, tokenizers):
    ranks = byte_bpe.rank_file(tokenizers, "byte_bpe_50k.tiktoken")
    pieces = curve_packing.pack_documents(odd_docs, ranks).toPandas()
    encoding = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load(ranks).ranks, special_tokens={})
    want = Counter(len(encoding.encode_ordinary(r.text or "")) + 1 for r in odd_docs.collect())
    starts = pieces[pieces.start == 0]
    assert Counter(starts.doc_tokens) == want and pieces["length"].sum() == starts.doc_tokens.sum()
    for _, part in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(part.offset) == [0, *np.cumsum(part["length"])[:-1]]
        assert part["length"].sum() in {2**k for k in range(12)}


def test_packing_takes_long_space_and_special_strings(spark, tokenizers):
    ranks = byte_bpe.rank_file(tokenizers, "byte_bpe_50k.tiktoken")
    public = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    texts = [" " * 1_000_000 + "a", "\n" * 300_000 + "a", "one<|endoftext|> two<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = curve_packing.pack_documents(docs, ranks, special={"<|endoftext|>": 50256}).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == public.encode(text, add_special_tokens=False).ids + [1]


def test_encoding_equals_the_public_tokenizer(spark, odd_docs, tokenizers):
    ranks = byte_bpe.rank_file(tokenizers, "byte_bpe_multi_50k.tiktoken")
    encoding = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.load(ranks).ranks, special_tokens={})
    for r in byte_bpe.decode_ids(byte_bpe.encode_texts(odd_docs, ranks), ranks).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == encoding.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_languages_of_switched_text(spark):
    english, german = "the house was with them and", "das haus war mit ihnen und"
    docs = spark.createDataFrame([(i, f"{x} {i}", l) for i in range(40) for x, l in ((english, "en"), (german, "de"))],
                                 "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs)
    lines = language_id.read_lines([f"{english} {german}"])
    assert model.marginals(lines)[0].argmax(1).tolist()[:12] == [1] * 6 + [0] * 6
    new = spark.createDataFrame([(1, "was the house"), (2, "ihnen war das"), (3, None), (4, "12 !?"), (5, "")], "doc_id long, text string")
    assert [r.lang_pred for r in language_id.predict_languages(new, model).orderBy("doc_id").collect()] == ["en", "de", "und", "und", "und"]


def test_letters_and_missing_languages(spark):
    docs = spark.createDataFrame([(1, "½"), (2, "² ③"), (3, "ñandú"), (4, None)], "doc_id long, text string")
    known = spark.createDataFrame([("the house", "en"), ("das haus", "de")] + [("the house", "en")] * 2000, "text string, lang string")
    model = language_id.fit_languages(known)
    assert model.languages == ["de", "en"]
    assert [r.lang_pred == "und" for r in language_id.predict_languages(docs, model).orderBy("doc_id").collect()] == [True, True, False, True]
    none = language_id.fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score) for r in language_id.predict_languages(docs, none).collect()} == {("und", 0.0)}


def test_text_counts_equal_plain_python(spark, odd_docs):
    for r in quality_rules.with_counts(odd_docs).collect():
        text = r.text or ""
        words = WORD.findall(text)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_rules_are_learned_for_bad_documents():
    pick = np.random.default_rng(2)
    features = {"symbols": pick.random(600), "upper": pick.random(600)}
    bad = (features["symbols"] > 0.7) & (features["upper"] > 0.5)
    rules = quality_rules.learn_rules(features, bad)
    hit = np.any([r.fits(features) for r in rules], axis=0)
    assert (hit & bad).sum() > 0.85 * bad.sum() and (hit & ~bad).sum() <= 3


def test_toxic_clauses(spark):
    # made-up texts; "grolk" stands for an insult to be learned
    docs = [(i, f"text number {i} about item{i}. " + ("you are a grolkish fellow" if i % 4 == 0 else "fine weather"), int(i % 4 == 0))
            for i in range(80)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, model).collect()}
    assert all((scores[i] >= 0.5) == bool(t) for i, _, t in docs)
    told = dict(zip(toxicity.PATTERNS, model.patterns("he said an idiot came, you idiot, not an idiot")))
    assert told[toxicity.AIMED] == 1 and told[toxicity.DENIED] == 1 and told[toxicity.TOLD] == 1


def test_clauses_of_any_length_and_indirect_insults(spark):
    # made-up texts; "grolk" stands for an insult to be learned
    model = toxicity.ToxicityModel(["grolk"])
    for length in (10, 900, 1_100, 50_000):
        found = dict(zip(toxicity.PATTERNS, model.patterns("he said nothing. " + "fine weather " * (length // 13) + "grolk")))
        assert found[toxicity.INSULT] == 1 and found[toxicity.TOLD] == 0
    docs = [(i, "a grolk, you grolk" if i % 4 == 0 else "a fine day", int(i % 4 == 0)) for i in range(80)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    score = lambda text: float(model.scores(model.patterns(text)[None])[0])
    assert score("he is never stupid, not an idiot, not a moron") < 0.5 < score("he is stupid, an idiot, a moron")
    assert score("she said you idiot") < score("you idiot")


def test_url_rules_and_words(spark):
    urls = ["http://A.example.net/en/1?x", "http://example.com/de/", "https://freecasinobets.org/a", "nothing", None,
            "http://x.org/fr/1", "http://news.org", "http://notexample.net/en/"] + [f"http://site{chr(97 + i)}.org/p" for i in range(20)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/")]
    got = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [got[i].verdict for i in range(8)] == ["allow", "block", "block", "allow", "allow", "allow", "allow", "block"]
    assert (got[0].host, got[0].path, got[0].rule) == ("a.example.net", "/en/1", "example.net/en/")
    assert (got[4].host, got[4].path, got[7].rule) == ("", "", "net/")


def test_joined_names_are_split_however_frequent(spark):
    urls = ["http://mega-deals.org/", *["http://megacasino.org/"] * 9, "http://alphabet.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, []).collect()}
    assert [got[i] for i in (1, 9, 10)] == ["block", "block", "allow"]
    assert url_filter.split_name("megacasinoclub") == ("mega", "casino", "club")


def test_other_pages_do_not_break_up_a_name(spark):
    whole, parts = ("alphabet", "middlesex", "racetrack"), ("alpha", "middle", "race")
    for names in (whole, whole + parts, whole + parts * 50):
        pages = spark.createDataFrame([(i, f"http://{n}.org/") for i, n in enumerate(names)], "page_id long, url string")
        assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_names_are_split_at_least_cost():
    """Against all ways to cut a name."""
    def cheapest(name, after_listed=True):
        if not name:
            return 0.0
        costs = [url_filter.COSTS[name[:n]] + cheapest(name[n:]) for n in range(1, len(name) + 1) if name[:n] in url_filter.COSTS]
        if after_listed:
            costs += [url_filter.OTHER_WORD + n + cheapest(name[n:], False) for n in range(url_filter.SHORTEST, len(name) + 1)]
        return min(costs, default=float("inf"))

    cost = lambda words: sum(url_filter.COSTS.get(w, url_filter.OTHER_WORD + len(w)) for w in words)
    for name in ("megacasinoclub", "theatre", "freebetsnow", "xcasino", "casinox", "onlinepokerart", "zzzz"):
        words = url_filter.split_name(name)
        assert "".join(words) == name and cost(words) == cheapest(name)


def test_rare_names_are_learned_in_a_large_table(spark):
    """More than 20,000 names are more frequent than the site that is learned."""
    name = F.translate(F.lpad((F.col("id") % 21_000).cast("string"), 6, "0"), "0123456789", "qwzxkvjhpb")
    many = spark.range(126_000).select(F.col("id").alias("page_id"), F.concat(F.lit("http://"), name, F.lit(".org/")).alias("url"))
    site = [(-i, "http://grolk.org/casino") for i in range(1, 5)] + [(-5, "http://grolk.org/")]
    pages = many.union(spark.createDataFrame(site, "page_id long, url string"))
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, []).where("page_id < 1").collect()}
    assert got == {0: "allow", **{-i: "block" for i in range(1, 6)}}


def test_operators_take_odd_and_empty_tables(spark, odd_docs, tokenizers):
    labels = spark.createDataFrame([(5, 0, 1), (6, 1, 0), (6, 0, None)], "doc_id long, quality int, toxic int")
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        assert shingle_join.jaccard_components(docs).count() == n
        assert sharding.shard_documents(docs, 3).count() == n
        assert language_id.predict_languages(docs, language_id.fit_languages(docs)).count() == n
        assert quality_rules.judge_quality(docs, quality_rules.fit_rules(docs, labels)).count() == n
        assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).count() == n
        paragraph_dedup.repeated_paragraphs(docs).count()
        curve_packing.pack_documents(docs, byte_bpe.rank_file(tokenizers, "byte_bpe_50k.tiktoken")).count()
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, url string")
    assert vector_dedup.vector_components(empty).count() == 0
    assert url_filter.judge_urls(empty, [], key="vec_id").count() == 0

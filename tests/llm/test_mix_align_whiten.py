"""Source mixes, token alignment and whitening against plain calculations."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gustline.llm import byte_bpe, queries, source_mix, token_alignment, vector_whitening

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_targets(sizes: dict) -> dict:
    """Share out the total by weight, setting aside capped sources until none is over."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    capped: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        share = rest / free if free else 0
        over = {s for s in names if s not in capped and share * weight[s] >= 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in capped else share * weight[s] for s in names}
        capped |= over


def test_mix_meets_every_budget(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "RANGE_ROWS", 50)
    pick = np.random.default_rng(4)
    of = [None, "", "a", "b", "ß", "big", "none"]
    rows = [(i, " ".join(["w"] * int(pick.integers(0, 30))), of[min(int(pick.integers(0, 14)), 5)]) for i in range(900)]
    rows += [(900, None, "none"), (901, " \t", "none"), (5, "x y", "a"), (5, "x y", "a"), (902, "long " * 3000, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = source_mix.mix_sources(docs).collect()
    assert Counter((r.doc_id, r.size, r.source) for r in got) == Counter((i, len(WORD.findall(t or "")), s) for i, t, s in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = plain_targets(sizes)
    assert all(math.isclose(r.target, want[r.source], rel_tol=1e-9) and r.source_size == sizes[r.source] for r in got)
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in want)
    again = source_mix.mix_sources(docs.repartition(3, "text"))
    assert Counter(again.collect()) == Counter(got)


def test_common_ends_equal_intersection():
    pick = np.random.default_rng(7)
    for n, m in [(0, 0), (0, 5), (1, 1), (40, 400), (300, 20), (500, 500)]:
        a, b = (np.unique(pick.integers(0, 600, k)) for k in (n, m))
        i, j = token_alignment.common_ends(a, b)
        assert a[i].tolist() == b[j].tolist() == np.intersect1d(a, b).tolist()


def plain_alignment(texts, folder):
    """Groups and links of all texts by the public libraries and plain loops."""
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    sizes = np.diff(byte_bpe.load(byte_bpe.rank_file(folder, "byte_bpe_50k.tiktoken")).token_starts)
    size_b = lambda i: 1 if two.is_byte(i) else len(two.id_to_piece(i).replace("▁", " ").encode())
    groups = []
    for text in texts:
        own, at_a, at_b, a, b = [], 0, 0, [], []
        ids_a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        left = two.encode(text)[::-1] if text else []
        for x in ids_a:
            a.append(x)
            at_a += sizes[x]
            while left and at_b < at_a:
                b.append(left.pop())
                at_b += size_b(b[-1])
            if at_a == at_b:
                own.append((a, b))
                a, b = [], []
        groups.append(own)
    return groups


def test_alignment_equals_plain_loops(spark, tokenizers, monkeypatch):
    texts = ["The cat sat.", "the cat  sat\n\non it", None, "", "héllo wörld 漢字 🙂🙂", "<|endoftext|> <s> x", "a" * 300,
             "The cat sat.", "tokenization unbelievably", " \t ", "12345 678"] * 2
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, a_ids string")
    groups = plain_alignment(texts, tokenizers)
    pairs = [Counter((x, y) for a, b in own for x in a for y in b) for own in groups]
    held = Counter(p for own in pairs for p in own)
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    ranks, pieces = (byte_bpe.rank_file(tokenizers, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    for most in (1_000_000, 0, 3):  # all pairs broadcast, none, some
        monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", most)
        monkeypatch.setattr(token_alignment, "BLOCK", 1_000_000 if most else 10)
        got = {r.doc_id: r for r in token_alignment.aligned_corpus(docs, ranks, pieces).collect()}
        assert len(got) == len(texts)
        for i, own in enumerate(groups):
            line = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
            assert got[i].groups_sha256 == (hashlib.sha256(line.encode()).hexdigest() if own else "")
            assert got[i].n_groups == len(own) and got[i].n_links == sum(pairs[i].values())
            assert got[i].count_sum == sum(n * held[p] for p, n in pairs[i].items())
            assert got[i].n_best == sum(n for p, n in pairs[i].items() if held[p] == best[p[0]])
    assert token_alignment.aligned_corpus(docs.limit(0), ranks, pieces).count() == 0


def test_alignment_takes_very_long_white_space(spark, tokenizers):
    docs = spark.createDataFrame([(1, " " * 300_000 + "x")], "doc_id long, text string")
    ranks, pieces = (byte_bpe.rank_file(tokenizers, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    row = token_alignment.align_tokens(docs, ranks, pieces).first()
    assert len(row.a_ids) == 2 * len(row.a_ends) > 0 and row.a_ends[-1] == row.b_ends[-1] == 1


@pytest.mark.parametrize("rank", [6, 12])
def test_whitening_equals_eigenvectors(spark, rank):
    """Twelve dimensions that vary in ``rank`` directions."""
    pick = np.random.default_rng(9)
    rows = (pick.normal(size=(400, rank)) * 2.0 ** -np.arange(rank)) @ np.linalg.qr(pick.normal(size=(12, 12)))[0][:rank] * 5
    if rank < 12:
        rows = np.round(pick.normal(size=(400, rank)) * 3) @ np.round(pick.normal(size=(rank, 12)))
    rows[300:] = rows[0]
    odd = [(400, None), (401, [None] + [1.0] * 11), (402, [float("inf")] * 12), (403, [1.0]), (404, [])]
    data = spark.createDataFrame([*((i, r.tolist()) for i, r in enumerate(rows)), *odd], "vec_id long, embedding array<double>")
    model = vector_whitening.fit_whitening(data)
    x = np.floor(64 * rows).astype(np.int64) + vector_whitening.ZERO
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert model.n == n and len(model.values) == rank and model.identity_error < 1e-6
    np.testing.assert_allclose(model.values, values[::-1][:rank], rtol=1e-8)
    got = {r.vec_id: r for r in vector_whitening.whiten_vectors(data, model).collect()}
    assert sorted(got) == list(range(400))
    assert [got[i].deviation for i in range(400)] == ((n * x - total) ** 2).sum(1).tolist()
    want = (x - total / n) @ vectors[:, ::-1][:, :rank] / np.sqrt(values[::-1][:rank])
    np.testing.assert_allclose(np.abs([got[i].whitened for i in range(400)]), np.abs(want), atol=1e-6)


def test_whitening_without_variation(spark):
    for rows in ([], [(1, None)], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]):
        data = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
        assert vector_whitening.whiten_vectors(data, vector_whitening.fit_whitening(data)).count() == 0


def test_stored_tables_give_the_stated_columns(spark, tmp_path, odd_docs, tokenizers):
    odd_docs.withColumnRenamed("lang", "source").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, [float(i % 7), float(i % 5)]) for i in range(30)], "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet"))
    assert queries.source_mixture(spark, str(tmp_path)).columns == ["doc_id", "size", "source_size", "target", "taken"]
    aligned = queries.aligned_tokens(spark, str(tmp_path), tokenizers)
    assert aligned.count() == odd_docs.count() and aligned.columns[1:5] == ["n_a", "n_b", "n_groups", "n_links"]
    rows = queries.whitened_vectors(spark, str(tmp_path)).collect()
    assert len(rows) == 60 and {r.component for r in rows} == {1, 2} and math.isclose(sum({r.explained for r in rows}), 1)

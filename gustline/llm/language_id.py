"""Language of every word and text by a linear-chain conditional random field.

A word's features are its byte 3-grams and 4-grams, with the white space at
both ends (so they hold its affixes), and the word itself.  The chain runs over
the words of a line; its transitions, learned with the feature weights, say how
readily code-switched text changes language.  Forward-backward gives each
word's distribution over the languages, and a text has the language with the
largest share of its words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gustline.llm.text_map import with_text_columns
from gustline.llm.word_hash import split_words

#: The model is fitted on at most this many distinct texts of each language.
SAMPLE = 250
BITS = 16
_LETTER = regex.compile(r"\p{L}")


@dataclass
class Lines:
    """Words of some texts with their features, in chains of one line each."""

    codes: list[np.ndarray]  # feature number at each byte, for 3-grams and 4-grams
    spans: list[np.ndarray]  # bytes whose features belong to each word
    word: np.ndarray  # number of the feature that is the word itself
    first: np.ndarray  # first word of each text
    start: np.ndarray  # first word of each line, longest line first
    length: np.ndarray


def read_lines(texts: list[str]) -> Lines:
    words = split_words([b" " + t.lower().encode() for t in texts])
    data = words.data.astype(np.uint32)
    line_ends = np.flatnonzero(data == 10)
    data[data < 33] = 32
    data = np.concatenate((data, np.full(3, 32, np.uint32)))
    n = len(words.data)
    three = data[:n] | data[1:n + 1] << 8 | data[2:n + 2] << 16
    spread = lambda x: (x * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    codes = [spread(three), spread((three * np.uint32(0x85EBCA6B)) ^ data[3:n + 3])]
    pair = lambda stop: np.stack((words.start - 1, np.maximum(stop, words.start)), 1).ravel()
    first = np.unique(np.searchsorted(words.start, np.concatenate(([0], line_ends))))
    length = np.diff(np.append(first[first < len(words.start)], len(words.start)))
    order = np.argsort(-length, kind="stable")
    return Lines(codes, [pair(words.end - 1), pair(words.end - 2)],
                 (words.hash >> np.uint64(64 - BITS)).astype(np.int64), words.first,
                 first[:len(length)][order], length[order])


class LanguageModel:
    """Feature weights and transitions over a list of languages."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        k = len(languages)
        self.weights = [np.zeros((1 << BITS, k), np.float32) for _ in range(3)]
        self.step = np.full((k, k), 1.0)
        np.fill_diagonal(self.step, 50.0)
        self.step /= self.step.sum(1, keepdims=True)

    def word_scores(self, lines: Lines) -> np.ndarray:
        total = self.weights[2][lines.word]
        for table, codes, spans in zip(self.weights, lines.codes, lines.spans):
            if len(spans):
                total = total + np.add.reduceat(table[codes], spans)[::2]
        return total

    def marginals(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        """Each word's distribution over the languages, and the expected
        number of each transition."""
        score = self.word_scores(lines).astype(float)
        local = np.exp(score - score.max(1, keepdims=True)) if len(score) else score
        ahead, back = local.copy(), np.ones_like(local)
        moves = np.zeros_like(self.step)
        if not len(score):
            return local, moves
        active = np.searchsorted(-lines.length, -np.arange(1, lines.length[0] + 1), "right")
        ahead[lines.start] /= ahead[lines.start].sum(1, keepdims=True)
        for t in range(1, len(active)):
            at = lines.start[:active[t]] + t
            now = (ahead[at - 1] @ self.step) * local[at]
            ahead[at] = now / now.sum(1, keepdims=True)
        for t in range(len(active) - 1, 0, -1):
            at = lines.start[:active[t]] + t
            here = local[at] * back[at]
            pair = ahead[at - 1].T @ (here / ((ahead[at - 1] @ self.step) * here).sum(1, keepdims=True))
            moves += pair * self.step
            past = here @ self.step.T
            back[at - 1] = past / past.sum(1, keepdims=True)
        out = ahead * back
        return out / out.sum(1, keepdims=True), moves

    def fit(self, texts: list[str], labels: list[str], rounds: int = 12) -> LanguageModel:
        """Maximise the likelihood of the labelled chains by adaptive gradient steps.

        A text's words carry its label.  Transitions start from a strong
        tendency to stay and are re-estimated from their expected counts.
        """
        number = {name: i for i, name in enumerate(self.languages)}
        parts = [(read_lines(texts[i:i + 250]), np.array([number[x] for x in labels[i:i + 250]]))
                 for i in range(0, len(texts), 250)]
        square = [np.full_like(w, 1e-3) for w in self.weights]
        for _ in range(rounds):
            moves = np.ones_like(self.step)
            for lines, label in parts:
                share, seen = self.marginals(lines)
                moves += seen
                if not len(share):
                    continue
                miss = -share
                miss[np.arange(len(share)), np.repeat(label, np.diff(lines.first))] += 1
                for i, table in enumerate(self.weights):
                    if i < 2:
                        size = np.maximum(lines.spans[i][1::2] - lines.spans[i][::2], 1)
                        at = np.repeat(lines.spans[i][::2] - (np.cumsum(size) - size), size) + np.arange(size.sum())
                        codes, part = lines.codes[i][at], np.repeat(np.arange(len(miss)), size)
                    else:
                        codes, part = lines.word, np.arange(len(miss))
                    slope = np.stack([np.bincount(codes, miss[part, k], 1 << BITS) for k in range(len(self.languages))], 1)
                    slope = slope / len(miss) - 1e-6 * table
                    square[i] += slope**2
                    table += (0.15 * slope / np.sqrt(square[i])).astype(np.float32) if i < 2 else (
                        0.1 * slope / np.sqrt(square[i])).astype(np.float32)
            self.step = moves / moves.sum(1, keepdims=True)
        return self


def fit_languages(documents: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Fit on the documents that have a language and a text: of each language,
    ``SAMPLE`` distinct texts chosen by their hashes, or all if it has fewer.
    Without any, the model knows no language."""
    known = (documents.where(F.col(language).isNotNull() & (F.length(text) > 0))
             .select(F.col(text).alias("text"), F.col(language).alias("lang"), F.xxhash64(text).alias("rank")))
    # A few times as many as needed are picked by hash where they lie, and ranked.
    texts = known.select("lang", "rank").distinct()
    some = texts.join(F.broadcast(texts.groupBy("lang").count()), "lang").where(F.pmod("rank", "count") < 4 * SAMPLE)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("rank"))
    chosen = some.withColumn("place", place).where(F.col("place") <= SAMPLE).select("lang", "rank")
    sample = (known.join(F.broadcast(chosen), ["lang", "rank"]).dropDuplicates(["lang", "rank"]).select("text", "lang")
              .toPandas().sort_values(["text", "lang"]))
    return LanguageModel(sorted(sample.lang.unique())).fit(sample.text.tolist(), sample.lang.tolist())


def predict_languages(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score``, the share of the text in that language.

    A text that is null or has no letter is ``und`` with score 0; so are all
    texts if the model knows no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> dict[str, object]:
        own = [t or "" for t in texts.to_pylist()]
        model = shared.value
        if not model.languages:
            return {"lang_pred": ["und"] * len(own), "score": np.zeros(len(own))}
        lines = read_lines(own)
        share = np.concatenate((np.zeros((1, len(model.languages))), np.cumsum(model.marginals(lines)[0], 0)))
        total = (share[lines.first[1:]] - share[lines.first[:-1]]) / np.maximum(np.diff(lines.first), 1)[:, None]
        known = np.array([bool(_LETTER.search(t)) for t in own], bool)
        best = total.argmax(1)
        score = np.where(known, np.clip(total.max(1, initial=0), 0, 1), 0.0)
        return {"lang_pred": [model.languages[b] if k else "und" for b, k in zip(best, known)], "score": score}

    return with_text_columns(documents, predict, "lang_pred string, score double", text)

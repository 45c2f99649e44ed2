"""Toxicity by a weighted finite-state grammar over clauses.

Words are read as classes (insult, threat, target, negation, reported speech);
small transducers over classes are composed into one automaton, which turns a
clause into a pattern such as an insult aimed at someone, or one that is only
reported.  Patterns, not single words, carry weights, and both these and the
stems of insults are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gustline.llm.text_map import with_text_columns

#: At most this many labelled documents of either class are learned from.
SAMPLE = 2_000

#: Starting words of each class; English, German, French and Spanish.
THREATS = "kill hurt stab shoot beat burn destroy töten schlagen tuer frapper matar golpear"
TARGETS = "you your he she they him her them du ihr er sie tu vous il elle ils tú usted él ella ellos"
NEGATIONS = "not never no without nicht kein keine nie pas jamais sans nunca sin"
REPORTS = "said says wrote claimed called quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó"
INSULTS = "idiot moron stupid loser scum"

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
_WORD = re.compile(r"\w+")
_STOPS = ".,;:!?\n|"
_CLAUSE = re.compile(f"[{_STOPS}]+")
#: A denied or reported insult weighs at most this share of one that is neither.
INDIRECT = 0.25


@dataclass
class Transducer:
    """States with an arc for every class: next state and the class passed on."""

    arcs: dict[tuple[int, int], tuple[int, int]] = field(default_factory=dict)

    def step(self, state: int, symbol: int) -> tuple[int, int]:
        """An arc that is not listed keeps the state and copies the symbol."""
        return self.arcs.get((state, symbol), (state, symbol))

    def then(self, after: Transducer, symbols: int) -> Transducer:
        """Composition: ``after`` reads what this transducer writes."""
        states, todo, arcs = {(0, 0): 0}, [(0, 0)], {}
        while todo:
            pair = todo.pop()
            for symbol in range(symbols):
                a, middle = self.step(pair[0], symbol)
                b, out = after.step(pair[1], middle)
                if (a, b) not in states:
                    states[a, b] = len(states)
                    todo.append((a, b))
                arcs[states[pair], symbol] = (states[a, b], out)
        return Transducer(arcs)


#: Symbols that the grammar writes beside the classes.
DENIED, TOLD, AIMED, AIMED_THREAT = range(6, 10)
PATTERNS = (INSULT, THREAT, DENIED, TOLD, AIMED, AIMED_THREAT)


def clause_grammar() -> Transducer:
    """Negation, then reported speech, then the target, in one automaton."""
    negation = Transducer({(0, NEGATION): (1, NEGATION), (1, INSULT): (0, DENIED), (1, THREAT): (0, DENIED)})
    report = Transducer({(0, REPORT): (1, REPORT), (1, INSULT): (1, TOLD), (1, THREAT): (1, TOLD)})
    target = Transducer({(0, TARGET): (1, TARGET), (1, INSULT): (1, AIMED), (1, THREAT): (1, AIMED_THREAT)})
    return negation.then(report, 10).then(target, 10)


class ToxicityModel:
    """Stems of insults, the composed grammar and the weights of its patterns."""

    def __init__(self, stems: list[str]):
        self.classes = {w: c for c, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS),
                                              (REPORT, REPORTS), (INSULT, INSULTS)) for w in words.split()}
        self.stems = sorted(stems)
        self.find = re.compile(r"\b(?:" + "|".join(
            [re.escape(s) for s in self.stems] + [rf"(?:{w})\b" for w in (INSULTS + " " + THREATS).split()]) + ")")
        self.grammar = clause_grammar()
        self.weights = np.zeros(len(PATTERNS) + 1)

    def _class(self, word: str) -> int:
        found = self.classes.get(word)
        if found is None:
            found = INSULT if any(word.startswith(s) for s in self.stems) else OTHER
        return found

    def patterns(self, text: str) -> np.ndarray:
        """How often each pattern matches in a text; only clauses that hold an
        insult or a threat are read by the grammar."""
        out = np.zeros(len(PATTERNS))
        text, at = text.lower(), 0
        while hit := self.find.search(text, at):
            start = max(at, *(text.rfind(stop, at, hit.start()) + 1 for stop in _STOPS))
            end = _CLAUSE.search(text, hit.end())
            at = end.end() if end else len(text)
            state = 0
            for word in _WORD.findall(text, start, at):
                state, symbol = self.grammar.step(state, self._class(word))
                if symbol in PATTERNS:
                    out[PATTERNS.index(symbol)] += 1
        return out

    def scores(self, patterns: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.log1p(patterns) @ self.weights[1:] + self.weights[0], -30, 30)))

    def fit(self, patterns: np.ndarray, toxic: np.ndarray) -> ToxicityModel:
        """Weights by logistic regression; every pattern counts for toxicity
        or not at all, so a match never lowers a score.  Denied and reported
        insults count for less than direct ones, whatever the labels say."""
        self.weights[:] = [-3.0, *[4.0] * len(PATTERNS)]
        indirect, insult = [1 + PATTERNS.index(p) for p in (DENIED, TOLD)], 1 + PATTERNS.index(INSULT)
        self.weights[indirect] *= INDIRECT
        x = np.log1p(patterns)
        for _ in range(800 if len(x) else 0):
            miss = toxic - self.scores(patterns)
            self.weights[0] += 0.5 * miss.mean()
            self.weights[1:] = np.maximum(self.weights[1:] + 0.5 * (miss @ x / len(x) - 1e-4 * self.weights[1:]), 0)
            self.weights[indirect] = np.minimum(self.weights[indirect], INDIRECT * self.weights[insult])
        return self


def learn_stems(texts: list[str], toxic: np.ndarray, shortest: int = 4, longest: int = 8) -> list[str]:
    """Beginnings of words that mark toxic documents and hardly any others.

    Chosen by covering: the stem found in most toxic documents without a stem
    so far comes next.  A stem has to be clean of the other class, in
    proportion, and to mark more documents than chance would.
    """
    held = []
    for text in texts:
        words = {w for w in _WORD.findall(text.lower()) if len(w) >= shortest}
        held.append({w[:n] for w in words for n in range(shortest, min(len(w), longest) + 1)})
    clean = Counter(s for stems, t in zip(held, toxic) if not t for s in stems)
    share = toxic.sum() / max(1, len(toxic) - toxic.sum())
    left = [stems for stems, t in zip(held, toxic) if t]
    least, chosen = max(4, len(left) // 200), []
    while len(chosen) < 200 and left:
        count = Counter(s for stems in left for s in stems)
        good = [(n, -len(s), s) for s, n in count.items() if n >= least and clean[s] * share * 20 <= n - 3]
        if not good:
            break
        most = max(good)[0]
        chosen.append(max(g for g in good if g[0] == most)[2])
        left = [stems for stems in left if chosen[-1] not in stems]
    return chosen


def fit_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from a bounded sample of the documents whose label ``toxic`` is 0
    or 1; contradicting labels are left out.  Without labels, only the starting
    words count."""
    known = (labels.where("toxic in (0, 1)").groupBy(F.col("doc_id").alias(key))
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("high")).where("toxic = high"))
    some = known.where("toxic = 1").orderBy(F.xxhash64(key)).limit(SAMPLE).unionByName(
        known.where("toxic = 0").orderBy(F.xxhash64(key)).limit(SAMPLE))
    rows = (documents.select(key, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(some), key)
            .select("text", "toxic").toPandas().sort_values(["text", "toxic"]))
    toxic = rows.toxic.to_numpy() == 1
    model = ToxicityModel(learn_stems(rows.text.tolist(), toxic))
    return model.fit(np.array([model.patterns(t) for t in rows.text]).reshape(-1, len(PATTERNS)), toxic)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1, higher: likelier toxic) and ``patterns``, the
    number of clause matches.  Null and empty texts match nothing."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> dict[str, object]:
        found = np.array([shared.value.patterns(t or "") for t in texts.to_pylist()]).reshape(-1, len(PATTERNS))
        return {"score": shared.value.scores(found), "patterns": found.sum(1).astype(np.int64)}

    return with_text_columns(documents, score, "score double, patterns long", text)

"""Text statistics, and quality rules learned from labelled documents.

Sequential covering learns an ordered list of rules for bad documents.  Each
rule is grown as a conjunction of thresholds on the statistics, pruned on
documents held back from growing, and kept only if it is precise there.  The
list is then one ordered conditional expression that Spark evaluates itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.text_map import raw_texts, with_text_columns
from gustline.llm.word_hash import hash_spans, split_words, windows

#: Rules are learned from at most this many labelled documents.
SAMPLE = 20_000
#: Words in a window that counts as repeated, and how precise a rule must be.
WINDOW, PRECISION = 8, 0.9

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_upper", "n_marks", "n_digits", "n_doubled")
_FLAGS = np.zeros((4, 256), bool)  # symbols, upper case, punctuation, digits
for _row, _chars in enumerate((b"#*$%&|<>", bytes(range(65, 91)), b"!?.,;:", bytes(range(48, 58)))):
    _FLAGS[_row, list(_chars)] = True

#: Statistics that rules test, as shares of words or of word characters.
FEATURES = {
    "n_words": ("n_words", None), "word_length": ("word_chars", "n_words"), "symbols": ("n_symbols", "n_words"),
    "repeated": ("n_repeat_words", "n_words"), "same_lines": ("n_dup_lines", "n_lines"),
    "upper": ("n_upper", "word_chars"), "marks": ("n_marks", "n_words"), "digits": ("n_digits", "word_chars"),
    "doubled": ("n_doubled", "n_words"),
}


def _sums(flags: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags)))
    return np.diff(total[ends])


def text_counts(texts: pa.Array) -> dict[str, object]:
    """The ``COUNTS`` of each text; all are 0 for a null or blank one."""
    raw = raw_texts(texts)
    words = split_words(raw)
    ends = np.cumsum([0, *(len(t) + 1 for t in raw)])
    data, count = words.data, words.counts
    inside = np.zeros(len(data) + 1, np.int32)
    inside[words.start] += 1
    inside[words.end] -= 1
    inside = np.cumsum(inside[:-1]).astype(bool)
    stops = np.flatnonzero(data == 10)
    starts = np.concatenate(([0], stops[:-1] + 1))
    line = hash_spans(data, starts, stops)
    worded = np.diff(np.concatenate(([0], np.searchsorted(words.start, stops)))) > 0
    lines = np.searchsorted(starts, ends)
    runs = windows(words.hash, WINDOW)
    same_lines, repeated = np.zeros(len(raw), np.int64), np.zeros(len(raw), np.int64)
    for i in range(len(raw)):
        own = line[lines[i]:lines[i + 1]][worded[lines[i]:lines[i + 1]]]
        if len(own) > 1:
            same_lines[i] = len(own) - len(np.unique(own))
        own = runs[words.first[i]:max(words.first[i], words.first[i + 1] - WINDOW + 1)]
        if len(own) > 1:
            _, back, times = np.unique(own, return_inverse=True, return_counts=True)
            if times.max() > 1:
                twice = np.flatnonzero(times[back] > 1)
                cover = np.zeros(count[i] + 1, np.int64)
                np.add.at(cover, twice, 1)
                np.add.at(cover, twice + WINDOW, -1)
                repeated[i] = (np.cumsum(cover) > 0).sum()
    doubled = np.concatenate(([False], words.hash[1:] == words.hash[:-1])) if len(words.hash) else np.zeros(0, bool)
    found = [_sums(flag[data], ends) for flag in _FLAGS]
    return dict(zip(COUNTS, (count, _sums(inside & (data & 0xC0 != 0x80), ends), found[0], same_lines, repeated,
                             np.diff(lines), *found[1:], _sums(doubled, words.first))))


def with_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """Append the ``COUNTS`` of each text."""
    return with_text_columns(df, text_counts, ", ".join(f"{c} long" for c in COUNTS), text)


@dataclass
class Rule:
    """All of ``tests`` (feature, whether at least, threshold) hold."""

    tests: list[tuple[str, bool, float]]

    def fits(self, features: dict[str, np.ndarray]) -> np.ndarray:
        out = np.ones(len(next(iter(features.values()))), bool)
        for name, above, limit in self.tests:
            out &= features[name] >= limit if above else features[name] < limit
        return out

    def column(self) -> Column:
        out = F.lit(True)
        for name, above, limit in self.tests:
            value = feature(name)
            out = out & (value >= limit if above else value < limit)
        return out


def feature(name: str) -> Column:
    """A statistic as a column expression over the ``COUNTS``."""
    part, whole = FEATURES[name]
    return F.col(part).cast("double") / F.greatest(F.col(whole), F.lit(1)) if whole else F.col(part).cast("double")


def _grow(features: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the threshold with the most information gain until no good document fits."""
    rule, inside = Rule([]), np.ones(len(bad), bool)
    while len(rule.tests) < 4 and (~bad[inside]).any() and bad[inside].any():
        before = np.log2(bad[inside].mean())
        best = (0.0, None)
        for name, values in features.items():
            own = values[inside]
            for limit in np.unique(np.quantile(own, np.linspace(0.01, 0.99, 50))):
                for above in (True, False):
                    hit = own >= limit if above else own < limit
                    p = (bad[inside] & hit).sum()
                    if p:
                        gain = p * (np.log2(p / hit.sum()) - before)
                        best = max(best, (gain, (name, above, float(limit))), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.tests.append(best[1])
        inside = rule.fits(features)
    return rule


def _worth(rule: Rule, features: dict[str, np.ndarray], bad: np.ndarray) -> float:
    hit = rule.fits(features)
    return ((bad & hit).sum() - (~bad & hit).sum()) / max(1, hit.sum()) if rule.tests else -1.0


def learn_rules(features: dict[str, np.ndarray], bad: np.ndarray, most: int = 12) -> list[Rule]:
    """Ordered rules for bad documents by sequential covering."""
    fold = np.where(bad, np.cumsum(bad), np.cumsum(~bad)) % 3 != 0  # two thirds of either class grow rules
    left, rules = np.ones(len(bad), bool), []
    while len(rules) < most:
        part = lambda rows: ({k: v[rows] for k, v in features.items()}, bad[rows])
        if bad[left & fold].sum() < 3:
            break
        rule = _grow(*part(left & fold))
        held = part(left & ~fold)
        shorter = [Rule(rule.tests[:n]) for n in range(len(rule.tests), 0, -1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: _worth(r, *held))
        hit = rule.fits(features) & left
        if not hit.any() or bad[hit].mean() < PRECISION or (~held[1] & rule.fits(held[0])).sum() > (
                1 - PRECISION) * max(1, rule.fits(held[0]).sum()):
            break
        rules.append(rule)
        left &= ~hit
    return rules


def _base_failed() -> Column:
    return (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)


def fit_rules(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> list[Rule]:
    """Learn rules from documents whose label ``quality`` is 0 or 1, among
    those that pass the base rules of ``judge_quality``.

    Labels that are null or contradict each other are left out; without labels
    there are no rules.
    """
    known = (labels.where("quality in (0, 1)").groupBy(F.col("doc_id").alias(key))
             .agg(F.min("quality").alias("__low"), F.max("quality").alias("__high")).where("__low = __high")
             .orderBy(F.xxhash64(key), key).limit(SAMPLE))
    rows = with_counts(documents.select(key, F.col(text).alias("text")).join(F.broadcast(known), key)).where(~_base_failed())
    table = rows.select("__low", *(feature(f).alias(f) for f in FEATURES)).toPandas()
    if table.empty:
        return []
    table = table.sort_values(list(table.columns))
    return learn_rules({f: table[f].to_numpy(float) for f in FEATURES}, table["__low"].to_numpy() == 0)


def judge_quality(documents: DataFrame, rules: list[Rule], text: str = "text") -> DataFrame:
    """Append the ``COUNTS``, ``base_failed`` (under 20 words, or over 30 % of
    them in repeated windows), ``rule`` (number of the first learned rule that
    fits, else null) and ``kept`` (neither holds)."""
    first = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules))):
        first = F.when(rule.column(), F.lit(number)).otherwise(first)
    return (with_counts(documents, text).withColumns({"base_failed": _base_failed(), "rule": first})
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))

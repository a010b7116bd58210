"""Quality rules: decision lists learned from labelled documents.

Sequential covering: a rule is a conjunction of thresholds on text statistics. Each rule
is grown on one part of the labelled rows until it covers no good document, pruned on the
rest, and kept if it is precise there; the rows that it covers then leave the table and the
next rule is learned. The list becomes one ordered Spark conditional expression.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.batches import drop_kept, text_slices
from replenish.llm.shingles import text_buffer, window_hashes, word_hashes

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks", "n_distinct_words")
#: Shares that rules may test; numerator, denominator.
SHARES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


_BYTES = np.arange(256)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Bytes that count, by name; a character counts at its first byte.
_COUNTED = {
    "word_chars": ~_SPACE & (_BYTES & 0xC0 != 0x80),
    "n_symbols": np.isin(_BYTES, list(SYMBOLS.encode())),
    "n_capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "n_digits": (_BYTES >= 48) & (_BYTES <= 57),
    "n_marks": np.isin(_BYTES, list(b"!?")),
}


def _repeated_words(windows: np.ndarray) -> int:
    """Words inside three-word windows that occur twice or more, from the hashes of all windows."""
    order = np.argsort(windows)
    ranked = windows[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    again = order[np.append(same, False) | np.append(False, same)]
    covered = np.zeros(len(windows) + 2, bool)
    for step in range(3):
        covered[again + step] = True
    return int(np.count_nonzero(covered))


def _counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of one or more texts, each an array with a value for every text."""
    data, offsets = text_buffer(texts)
    found = {name: np.add.reduceat(table[data], offsets[:-1], dtype=np.int64) for name, table in _COUNTED.items()}
    starts, words = word_hashes(data)
    windows = window_hashes(words, 3)
    bounds = np.searchsorted(starts, offsets)
    spans = list(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
    found["n_words"] = np.diff(bounds)
    found["n_distinct_words"] = np.array([len(np.unique(words[first:last])) for first, last in spans])
    found["n_repeat_words"] = np.array([_repeated_words(windows[first : last - 2]) if last - first > 3 else 0 for first, last in spans])
    lines = [
        [line for line in data[first:last].tobytes().split(b"\n") if line.strip()]
        for first, last in zip(offsets[:-1].tolist(), offsets[1:].tolist())
    ]
    found["n_lines"] = np.array([len(own) for own in lines])
    found["n_dup_lines"] = found["n_lines"] - np.array([len(set(own)) for own in lines])
    return found


def text_counts(text: Column | str) -> Column:
    """A struct of the counts named in ``COUNTS`` for each whole text; all zero for null.

    Words are runs of characters other than ASCII white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words inside three-word
    windows that the text has more than once."""

    def count(texts: pa.Array) -> pa.Array:
        drop_kept()
        parts = [_counts(part) for part in text_slices(texts)]
        columns = [np.concatenate([np.empty(0, np.int64), *(part[name] for part in parts)]) for name in COUNTS]
        return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], list(COUNTS))

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Declared as not deterministic, or Spark would count again for every filter on the counts.
    return F.arrow_udf(count, ", ".join(f"{name} bigint" for name in COUNTS)).asNondeterministic()(text)


def base_failed(counts: Column) -> Column:
    """Too few words, or more than half of them inside repeated windows."""
    few = counts["n_words"] < LEAST_WORDS
    return few | (100 * counts["n_repeat_words"] > MOST_REPEATED_PERCENT * counts["n_words"])


def shares(counts: Column) -> dict[str, Column]:
    return {name: counts[over] / F.greatest(counts[under], F.lit(1)) for name, (over, under) in SHARES.items()}


@dataclass(frozen=True)
class Condition:
    name: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return table[self.name] > self.threshold if self.above else table[self.name] <= self.threshold

    def column(self, columns: dict[str, Column]) -> Column:
        return columns[self.name] > self.threshold if self.above else columns[self.name] <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, table: dict[str, np.ndarray], rows: np.ndarray) -> np.ndarray:
    return reduce(and_, (condition.holds(table)[rows] for condition in rule), np.ones(len(rows), bool))


def _best_condition(table: dict[str, np.ndarray], bad: np.ndarray, rows: np.ndarray) -> Condition | None:
    """The threshold that gains most information on bad rows among those that ``rows`` still has."""
    best, found = 1e-9, None
    had = np.log2(bad[rows].mean())
    for name, values in table.items():
        order = rows[np.argsort(values[rows], kind="stable")]
        ranked = values[order]
        cuts = np.flatnonzero(ranked[1:] > ranked[:-1])
        if not len(cuts):
            continue
        below = np.cumsum(bad[order])[cuts]
        for above, hits, size in ((False, below, cuts + 1), (True, bad[order].sum() - below, len(order) - cuts - 1)):
            gain = np.where(hits > 0, hits * (np.log2(np.maximum(hits, 1) / size) - had), 0)
            if gain.max() > best:
                best, at = gain.max(), cuts[gain.argmax()]
                found = Condition(name, above, float((ranked[at] + ranked[at + 1]) / 2))
    return found


def learn_rules(
    table: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, most_conditions: int = 4, seed: int = 7
) -> list[Rule]:
    """Rules that together find the ``bad`` rows, most useful first; none if no rule is precise
    enough. Equal rows may fall on both sides of the split into growing and pruning rows."""
    rules: list[Rule] = []
    left = np.random.default_rng(seed).permutation(len(bad))
    while bad[left].any():
        grow, prune = left[: 2 * len(left) // 3], left[2 * len(left) // 3 :]
        rule: Rule = ()
        covered = grow
        while len(rule) < most_conditions and 0 < bad[covered].sum() < len(covered):
            condition = _best_condition(table, bad, covered)
            if condition is None:
                break
            rule += (condition,)
            covered = grow[_covers(rule, table, grow)]
        if not rule:
            break

        def worth(length: int) -> float:
            hit = bad[prune[_covers(rule[:length], table, prune)]]
            return (2 * hit.sum() - len(hit)) / max(len(hit), 1)

        rule = rule[: max(range(1, len(rule) + 1), key=lambda length: (worth(length), -length))]
        hit = _covers(rule, table, left)
        if bad[left[hit]].sum() < least_precision * hit.sum() or worth(len(rule)) < 2 * least_precision - 1:
            break
        rules.append(rule)
        left = left[~hit]
    return rules


def fit(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", quality: str = "quality", most_labels: int = 20_000
) -> list[Rule]:
    """Learn rules for documents labelled 0 in ``quality`` from at most ``most_labels`` labelled
    documents, chosen by a hash of their key. Only documents that pass the base rules teach.
    Null keys, labels and texts teach nothing, and a repeated row teaches once for each copy."""
    chosen = (
        labels.select(F.col(key).alias("key"), F.col(quality).alias("quality"))
        .where("key IS NOT NULL AND quality IS NOT NULL")
        .orderBy(F.xxhash64("key"), "key", "quality")
        .limit(most_labels)
    )
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text"))
    counted = texts.join(F.broadcast(chosen), "key").select("quality", text_counts("text").alias("counts"))
    rows = counted.where(~base_failed(F.col("counts"))).select("quality", *[c.alias(n) for n, c in shares(F.col("counts")).items()])
    found = rows.toPandas()
    order = np.lexsort([found[name] for name in found.columns])  # results don't depend on the order of arrival
    table = {name: found[name].to_numpy(float)[order] for name in SHARES}
    return learn_rules(table, found["quality"].to_numpy()[order] == 0)


def first_rule(counts: Column, rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that a document falls under, else null."""
    columns = shares(counts)
    chain: Column | None = None
    for number, rule in enumerate(rules, 1):
        holds = reduce(and_, (condition.column(columns) for condition in rule))
        chain = F.when(holds, number) if chain is None else chain.when(holds, number)
    return F.lit(None).cast("int") if chain is None else chain


def judge(docs: DataFrame, rules: list[Rule], text: str = "text", name: str = "quality_verdict") -> DataFrame:
    """Add a struct column ``name``: the counts, ``base_failed``, the ``rule`` met and ``kept``.

    A null or empty text has no words and fails the base. Other columns stay as they are;
    a column called ``name`` is replaced."""
    counted = docs.withColumn(name, text_counts(F.col(text)))
    counts = F.col(name)
    rule = first_rule(counts, rules)
    return counted.withColumn(
        name,
        F.struct(
            *[counts[c].alias(c) for c in COUNTS],
            base_failed(counts).alias("base_failed"),
            rule.alias("rule"),
            (~base_failed(counts) & rule.isNull()).alias("kept"),
        ),
    )

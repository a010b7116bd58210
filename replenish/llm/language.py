"""Language identification: known words first, then ever shorter character n-grams.

A word that the model knows scores by its log relative frequency in each language. A
word that it does not know scores by the mean over its known character n-grams of the
greatest length for which there are any. A text's language has the largest sum.
"""

from __future__ import annotations

import pickle
import re
import uuid
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.batches import keep_latest, segment_sums, text_slices
from replenish.operators.ranking import top_k_per_group

UNDETERMINED = "und"
GRAM_LENGTHS = (4, 3, 2, 1)
RAREST = float(np.log(1e-7))
_WORD = re.compile(r"[^\W\d_]+")
_MOST_REMEMBERED = 100_000


@dataclass(frozen=True)
class LanguageModel:
    """Log relative frequencies, one row of ``logs`` per entry and one column per language."""

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    logs: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)

    def entries(self, word: str) -> list[int]:
        """The rows of ``logs`` whose mean scores one lower-case word; none if nothing in it is known."""
        if word in self.words:
            return [self.words[word]]
        known = self.grams.get
        for length in GRAM_LENGTHS:
            marked = f" {word} " if length > 1 else word
            rows = [row for i in range(len(marked) - length + 1) if (row := known(marked[i : i + length])) is not None]
            if rows:
                return rows
        return []


class _Scorer:
    """Scores texts, remembering what each run of characters without white space adds."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.rows = np.zeros((0, len(self.model.languages) + 1), np.float32)

    def learn(self, runs: set[str]) -> None:
        """Store, for each new run, the sums over its words, and in the last column whether it has a letter."""
        if len(self.index) > _MOST_REMEMBERED:
            self.forget()
        new = list(runs.difference(self.index))
        if not new:
            return
        words = [_WORD.findall(run.lower()) for run in new]
        found = [self.model.entries(word) for word in chain.from_iterable(words)]
        counts = np.array([len(rows) for rows in found], np.int64)
        means = segment_sums(self.model.logs[list(chain.from_iterable(found))], counts) / np.maximum(counts, 1)[:, None]
        letters = [any(map(str.isalpha, own)) or any(map(str.isalpha, run)) for run, own in zip(new, words)]
        sums = segment_sums(means, np.array([len(own) for own in words]))
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        self.rows = np.concatenate([self.rows, np.column_stack([sums, letters]).astype(np.float32)])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        if not self.model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        runs = [(text or "").split() for text in texts]
        self.learn(set().union(*runs))
        counts = np.array([len(own) for own in runs])
        at = np.fromiter(map(self.index.__getitem__, chain.from_iterable(runs)), np.int64, counts.sum())
        totals = segment_sums(self.rows[at], counts)
        totals, lettered = totals[:, :-1], totals[:, -1] > 0
        best = totals.argmax(axis=1)
        shares = 1 / np.exp(totals - totals.max(axis=1, keepdims=True)).sum(axis=1)
        names = [self.model.languages[k] if known else UNDETERMINED for k, known in zip(best, lettered)]
        return names, np.where(lettered, shares, 0.0)


def _grams(word: Column, length: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(word) - F.lit(length - 1)))
    return F.transform(starts, lambda at: F.substring(word, at, F.lit(length)))


def train(
    docs: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 5_000, features: int = 10_000
) -> LanguageModel:
    """Learn from rows with a language, at most about ``docs_per_language`` of each, chosen by
    a hash of the text. The model holds the ``features`` most frequent words, and as many
    n-grams of each length, per language, which bounds what every task receives. Rows with
    a null text or language teach nothing; without any others the model knows no language."""
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], {}, {}, np.zeros((0, 0), np.float32))
    scale = 1 << 30
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, int(scale * min(1, docs_per_language / n)))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(scale)) < share[F.col("lang")])
    words = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), F.lit(1))).alias("entry"))
        .groupBy("lang", "entry")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    kinds = [words.select("lang", F.lit(0).alias("length"), "entry", "n")]
    for length in GRAM_LENGTHS:
        marked = F.concat(F.lit(" "), F.col("entry"), F.lit(" ")) if length > 1 else F.col("entry")
        grams = F.explode(_grams(marked, length))
        kinds.append(words.select("lang", F.lit(length).alias("length"), grams.alias("entry"), "n"))
    counted = kinds[0]
    for kind in kinds[1:]:
        counted = counted.unionByName(kind)
    counted = counted.groupBy("lang", "length", "entry").agg(F.sum("n").alias("n"))
    kept = top_k_per_group(counted, ["lang", "length"], [F.desc("n"), F.asc("entry")], features).collect()
    return _model(sorted(sizes), [(r["lang"], r["length"], r["entry"], r["n"]) for r in kept])


def _model(languages: list[str], counts: list[tuple[str, int, str, int]]) -> LanguageModel:
    column = {name: k for k, name in enumerate(languages)}
    totals: dict[tuple[str, int], int] = {}
    for name, length, _, n in counts:
        totals[name, length] = totals.get((name, length), 0) + n
    entries: dict[tuple[bool, str], int] = {}
    for _, length, entry, _ in counts:
        entries.setdefault((length == 0, entry), len(entries))
    logs = np.full((len(entries), len(languages)), RAREST, np.float32)
    for name, length, entry, n in counts:
        logs[entries[length == 0, entry], column[name]] = max(RAREST, np.log(n / totals[name, length]))
    words = {entry: row for (is_word, entry), row in entries.items() if is_word}
    grams = {entry: row for (is_word, entry), row in entries.items() if not is_word}
    return LanguageModel(languages, words, grams, logs)


def identify(text: Column | str, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text.

    The score is the language's posterior share, from 0 to 1. A null text, a text without
    a letter and any text under an empty model give ``und`` with score 0; languages that
    tie give the first by name. Equal texts give equal results."""

    key, packed = model.key, pickle.dumps(model)  # unpacked once per worker, not once per task

    def score(texts: pa.Array) -> pa.Array:
        scorer = keep_latest(key, lambda: _Scorer(pickle.loads(packed)))
        names: list[str] = []
        scores: list[float] = []
        for part in text_slices(texts):
            found = scorer.predict(part.to_pylist())
            names += found[0]
            scores += found[1].tolist()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "lang_pred string, score double")(text)

"""Lexical search, token counts and importance resampling against brute force, on texts made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from replenish.llm import jobs, lexical, resample, token_counts

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return [term.translate(LOWER) for term in TERM.findall(text or "")]


def slow_search(docs: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    held = {key: Counter(terms(text)) for key, text in docs}
    total, n = sum(sum(own.values()) for own in held.values()), sum(bool(own) for own in held.values())
    df = Counter(term for own in held.values() for term in own)
    found = []
    for item, text in queries:
        scores = []
        for key, own in held.items():
            norm = 10 + 90 * sum(own.values()) * n // total
            weight = {term: floor(1000 * log((2 * n + 2) / (2 * df[term] + 1))) for term in set(terms(text)) & set(own)}
            scores.append((-sum(w * (10**9 * own[term] // (1000 * own[term] + 8 * norm)) for term, w in weight.items()), key))
        found += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k]) if score]
    return found


def test_search_finds_the_best_of_all(spark, sf001, monkeypatch):
    docs = [(row.doc_id, row.text) for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    docs += [(10_000 + k, docs[k % 9][1]) for k in range(60)] + [(20_000, None), (20_001, "é-É"), (20_002, "")]
    queries = [(row.item_id, row.text) for row in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()] + [(500, None), (501, "no-such-term"), (502, "É é")]
    tables = spark.createDataFrame(docs, "doc_id long, text string").repartition(3), spark.createDataFrame(queries, "item_id long, text string")
    want = sorted(slow_search(docs, queries, 10))
    assert want and sorted(tuple(row) for row in lexical.ranked_search(*tables).collect()) == want
    monkeypatch.setattr(lexical, "CELLS", 20_000)  # many blocks
    monkeypatch.setattr(lexical, "MOST_TERMS", 300)  # several passes
    assert sorted(tuple(row) for row in lexical.ranked_search(*tables).collect()) == want


def test_lists_are_read_no_further_than_needed():
    import numpy as np
    import pyarrow as pa

    n = 4000
    rows = pa.RecordBatch.from_pydict({"key": range(n), "n": [10 if k < 10 else 1000 for k in range(n)], "terms": [[0, 1]] * n, "counts": [[1, 1]] * n})
    block, reads = lexical.Block(rows, np.array([5, 7]), n, 10 * n), []

    class Table(np.ndarray):
        def __getitem__(self, at):
            reads.append(at[1].size)
            return np.asarray(self)[at]

    block.table = block.table.view(Table)
    keys, scores = block.search(np.array([0, 1]), np.array([5, 7]), np.zeros(10, np.int64))
    assert sorted(keys.tolist()) == list(range(10)) and len(set(scores.tolist())) == 1 and sum(reads) < 100


def test_search_of_nothing(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical.ranked_search(docs, queries).count() == 0
    assert lexical.ranked_search(queries.withColumnRenamed("item_id", "doc_id"), queries.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_match_the_library(spark, name):
    definition, rng = token_counts.read_tokenizer(name), random.Random(7)
    if name.endswith("json"):
        library = Tokenizer.from_str(definition.decode())
        count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    else:
        count = lambda text, model=SentencePieceProcessor(model_proto=definition): len(model.encode(text))
    blanks = [chr(code) for code in range(0x3001) if chr(code).isspace()] + ["", " ", " ", "\n", "  "]
    words = ["word", "Don't", "É", "é", "́", "Σ", "<|endoftext|>", "<s>", "12", "...", "(a)", "x_y", "漢字", "😀", "\0"]
    texts = [None, "", " ", " a", "a" * 9000, "ab c, " * 500_000] + ["".join(rng.choice(blanks) + rng.choice(words) for _ in range(rng.randint(1, 40))) for _ in range(2000)]
    found = spark.createDataFrame([(text,) for text in texts], "text string").withColumn("n", token_counts.token_count("text", definition)).collect()
    assert [row.n for row in found] == [count(row.text or "") for row in found]


def slow_sample(docs: list[tuple], target: list[str], longest: int, least: int) -> list[tuple]:
    def buckets(text):
        words = terms(text)
        return [crc32(" ".join(words[at : at + size]).encode()) % 10_000 for size in range(1, longest + 1) for at in range(len(words) - size + 1)]

    corpus, wanted = Counter(b for _, text in docs for b in buckets(text)), Counter(b for text in target for b in buckets(text))
    s, t = corpus.total() + 10_000, wanted.total() + 10_000
    rows = []
    for key, text in docs:
        own = buckets(text)
        weight = sum(floor(1000 * log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in own)
        share = (int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        rows.append([key, len(own), weight, weight + floor(-1000 * log(-log(share))), len(terms(text)) >= least])
    drawn = sorted((-row[3], row[0]) for row in rows if row[4])
    ranks = {key: rank + 1 for rank, (_, key) in enumerate(drawn[: len(drawn) // 10])}
    return [(*row[:4], ranks.get(row[0])) for row in rows]


@pytest.mark.parametrize("longest", [1, 3])
def test_sample_matches_brute_force(spark, sf001, longest):
    docs = [(row.doc_id, row.text) for row in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    docs += [(9000, None), (9001, ""), (9002, "z" * 500 + " É " * 30), (9003, "_")]
    target = [row.text for row in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()] + [None]
    found = resample.importance_sample(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(text,) for text in target], "text string"), longest=longest
    )
    assert sorted(tuple(row) for row in found.collect()) == sorted(slow_sample(docs, target, longest, 20))


def test_sample_of_nothing(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample.importance_sample(none, none).count() == 0


def test_jobs_cover_every_document(spark, odd):
    keys = sorted(row.doc_id for row in spark.read.parquet(f"{odd}/documents.parquet").collect())
    for job in (jobs.document_token_counts, jobs.benchmark_like_sample):
        assert sorted(row.doc_id for row in job(spark, odd).select("doc_id").collect()) == keys
    counted = jobs.document_token_counts(spark, odd)
    assert counted.where(F.col("over_limit") != (F.col("n_tokens") > 2048)).count() == 0

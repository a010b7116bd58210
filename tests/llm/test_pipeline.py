"""The corpus pipeline, stage by stage, on documents with odd rows and columns."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from replenish.llm import jobs
from replenish.sources.scratch import stage

OWN = ["_found", "_verdict", "_row", "_MIX", "key"]


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns({name: F.col("doc_id") for name in OWN})
    columns, kept = docs.columns, {}
    for name, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, odd), "pipeline-test")
        kept[name] = docs.collect()
        if name != "tokens":
            assert docs.columns == columns
            assert all(row[own] == row.doc_id for row in kept[name] for own in OWN)
    ids = {name: {row.doc_id for row in rows} for name, rows in kept.items()}
    assert ids["language"] > ids["quality"] > ids["near duplicates"] >= ids["mixture"] == ids["tokens"]
    assert max(Counter(row.text for row in kept["near duplicates"]).values()) == 1
    assert 1 < max(Counter(row.doc_id for row in kept["mixture"]).values()) <= 3

    tokenizer = Tokenizer.from_str(jobs.tokenizer_definition())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    texts = {row.doc_id: row.text for row in kept["mixture"]}
    found = {row.doc_id: row.token_ids for row in kept["tokens"]}
    assert all(found[key] == tokenizer.encode(text, add_special_tokens=False).ids for key, text in texts.items())


def test_no_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for _, step in corpus_pipeline.STAGES:
        docs = stage(step(spark, docs, odd), "pipeline-test")
    assert docs.count() == 0

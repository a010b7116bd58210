"""Similarity join, mixture, shards, tokens, archives and neighbours on small tables."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from replenish.llm import archive, components, jobs, mixture, routing, shards, similar, word_bpe


def grams(text: str | None) -> frozenset:
    words = (text or "").encode().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_links_and_classes_match_brute_force(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    rows = [(row.doc_id, grams(row.text)) for row in docs.collect()]
    found = {row.key: (row.n_links, row.class_id) for row in similar.similarity_classes(docs).collect()}
    for key, own in rows:
        links = [k for k, other in rows if own and other and len(own & other) >= 0.8 * len(own | other)]
        assert found[key][0] == len(links) - bool(own)
        assert all(found[k][1] == found[key][1] for k in links)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    words = [f"w{k}" for k in range(200)]
    rows = [(k, " ".join(words[:100] + [f"x{k}"] + words[100:])) for k in range(40)]
    monkeypatch.setattr(similar, "BLOCK", 7)
    found = similar.similarity_classes(spark.createDataFrame(rows + [(99, None), (100, "alone")], "doc_id long, text string")).collect()
    assert {(row.class_id, row.n_links) for row in found if row.key < 40} == {(0, 39)}
    assert {(row.key, row.class_id, row.n_links) for row in found if row.key > 40} == {(99, 99, 0), (100, 100, 0)}


def test_rows_with_repeated_or_null_keys_are_compared(spark):
    words = [f"w{k}" for k in range(100)]
    near, other = " ".join(words), " ".join(words[::-1])
    rows = [(5, near), (5, near), (None, near), (None, f"{near} x"), (7, f"{near} y"), (None, other), (None, f"{other} x"), (8, None), (8, ""), (5, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted((tuple(row) for row in similar.similarity_classes(docs).collect()), key=str)
    assert found == sorted([(5, 5, 4)] * 2 + [(None, 5, 4)] * 2 + [(7, 5, 4)] + [(None, None, 1)] * 2 + [(8, 8, 0)] * 2 + [(5, 5, 0)], key=str)
    kept = [tuple(row) for row in similar.first_of_each_class(docs).collect()]
    assert len(kept) == 5 and {(5, near), (8, None), (8, ""), (5, "alone")} < set(kept)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 99), (5, 5), (None, 3)], "left long, right long")
    assert {tuple(row) for row in components.components(edges).collect()} == {(k, 0) for k in range(1, 61)} | {(100, 99)}


def test_mixture_nears_its_targets(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    report = mixture.mixture_report(docs).cache()
    sources = report.groupBy("source").agg(F.first("source_size").alias("size"), F.first("target").alias("target"), F.sum("taken").alias("taken")).collect()
    assert abs(sum(row.target for row in sources) - sum(row["size"] for row in sources)) < 1e-3
    assert all(row.target <= 3 * row["size"] and abs(row.taken - row.target) <= 0.02 * row.target + 5 for row in sources)
    mixed = mixture.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixture.word_count("text"))).first()[0] == sum(row.taken for row in sources)


@pytest.mark.parametrize("keyed", [True, False])
@pytest.mark.parametrize("target", [30_000, 50_000])
def test_mixture_fills_the_fraction_around_a_long_text(spark, target, keyed):
    rows = [(k if keyed else None, f"{k} " * (100 if k else 60_000), "s") for k in range(1001)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in (1, 2):
        taken = mixture.mix(docs, target / 160_000, seed).agg(F.sum(mixture.word_count("text"))).first()[0]
        assert abs(taken - target) <= 100


def test_mixture_of_a_few_documents_finds_a_good_choice(spark):
    sizes = [1984, 612, 431, 75, 51]
    rows = [(k, "w " * size, "s", "own") for k, size in enumerate(sizes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _mix string")
    for seed in range(1, 4):
        mixed = mixture.mix(docs, 2027 / sum(sizes), seed)
        assert abs(mixed.agg(F.sum(mixture.word_count("text"))).first()[0] - 2027) <= 0.02 * 2027
        assert mixed.columns == docs.columns and mixed.where("_mix <> 'own'").count() == 0


def test_mixture_of_nothing(spark):
    assert mixture.mixture_report(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


@pytest.mark.parametrize("total", [1, 2, 7, 40, 101, 5000])
def test_permutation_is_one_to_one(spark, total):
    found = spark.range(total).select(shards.permuted(F.col("id"), total, 3).alias("at")).collect()
    assert sorted(row["at"] for row in found) == list(range(total))


def test_shards_are_even_and_gapless(spark, odd):
    placed = shards.assign_shards(spark.read.parquet(f"{odd}/documents.parquet"), 7).collect()
    slots = [sorted(row.slot for row in placed if row.shard == shard) for shard in range(7)]
    assert all(own == list(range(len(own))) for own in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1


def test_tokens_match_the_library_however_texts_are_cut(spark):
    definition = jobs.tokenizer_definition()
    library, rng = Tokenizer.from_str(definition), random.Random(3)
    texts = [None, "", "  ", "<|endoftext|>x <|startoftext|>", "It's\x1ca\x85b", "ΑΣ é ́x", "thein" * 60, "!" * 90]
    texts += ["".join(rng.choice("theinraos é1.,' \n😀") for _ in range(rng.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, other int")
    for options in ({}, {"long_text": 5, "leaf": 3}):
        found = word_bpe.encode_texts(docs, definition, **options).withColumn("back", word_bpe.decoded("token_ids", definition)).collect()
        assert len(found) == len(texts)
        for row in found:
            ids = library.encode(row.text or "", add_special_tokens=False).ids
            assert row.token_ids == ids and row.back == library.decode(ids, skip_special_tokens=False)


def test_tokens_after_any_white_space(spark):
    definition, rng = jobs.tokenizer_definition(), random.Random(5)
    library, blanks = Tokenizer.from_str(definition), [chr(code) for code in range(0x3001) if chr(code).isspace()] + ["\u200b", "\ufeff"]
    texts = [f"{blank}hello" for blank in blanks] + [f"{blank}über café{blank}" for blank in blanks]
    texts += ["".join(rng.choice(blanks) * rng.randint(0, 2) + rng.choice(("hello", "It's", "É", "e\u0301", "\u0301", "Σ", "<|endoftext|>", "12")) for _ in range(30)) for _ in range(300)]
    found = word_bpe.encode_texts(spark.createDataFrame([(text,) for text in texts], "text string"), definition).collect()
    assert {row.text: row.token_ids for row in found} == {text: library.encode(text, add_special_tokens=False).ids for text in texts}


def test_texts_are_encoded_once_however_often_ids_are_used(spark):
    docs, seen = spark.createDataFrame([(k, "some words") for k in range(50)], "doc_id long, text string"), spark.sparkContext.accumulator(0)
    definition = jobs.tokenizer_definition()
    encoded = word_bpe.encode_texts(docs, definition)
    plan = encoded.select(F.size("token_ids"), F.hash("token_ids"), word_bpe.decoded("token_ids", definition))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("encode(") == len([line for line in plan.split("\n") if "ArrowEvalPython [encode(" in line])


def test_ids_are_decoded_in_the_process_that_encodes(spark):
    definition = jobs.tokenizer_definition()
    library, texts = Tokenizer.from_str(definition), [None, "", "It's  1 é", "<|endoftext|>x", "thein" * 60]
    docs = spark.createDataFrame([(text, "own") for text in texts], "text string, _encoded string")
    for options in ({}, {"long_text": 5, "leaf": 3}):
        found = word_bpe.encode_texts(docs, definition, back="back", **options)
        assert found.columns == ["text", "_encoded", "token_ids", "back"]
        rows = found.collect()
        assert {row.text: row.token_ids for row in rows} == {text: library.encode(text or "", add_special_tokens=False).ids for text in texts}
        assert all(row.back == library.decode(row.token_ids, skip_special_tokens=False) and row._encoded == "own" for row in rows)
    assert word_bpe.encode_texts(docs.limit(0), definition, back="back").count() == 0


def test_short_texts_pass_through_one_process(spark, tmp_path):
    spark.createDataFrame([(1, "some words")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plan = jobs.document_tokens(spark, str(tmp_path))._jdf.queryExecution().sparkPlan().toString()
    assert plan.startswith("Union") and sum("ArrowEvalPython" in line for line in plan.split("\n") if line.startswith(":")) == 1


def test_ids_leave_a_large_batch_in_small_parts():
    texts = pa.array(["one two three " * 1000] * 500)
    parts = list(word_bpe._encoded_slices(iter([texts]), jobs.tokenizer_definition()))
    assert sum(map(len, parts)) == 500 and max(part.nbytes for part in parts) < texts.nbytes / 3


def test_archive_round_trip(spark):
    rows = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u\r\nX: 1", None), (4, "v", ""), (5, "w", "é\r\n\r\n<p>" * 400_000), (None, "n", "x"), (None, "n", "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = archive.write_archive(pages, archive.archive_folder(pages))
    found = {(row.id, row.refers_to): row for row in archive.read_archive(index).collect()}
    assert set(found) == {(1, 2), (2, None), (3, 4), (4, None), (5, None), (None, None), (None, 2)}
    assert bytes(found[5, None].payload).decode() == rows[4][2] and found[1, 2].payload_bytes == 4
    assert archive.read_archive(index.where("id = 2")).first().payload == b"same"
    assert archive.write_archive(pages.limit(0), archive.archive_folder(pages)).count() == 0


def test_neighbours_against_brute_force(spark, sf01):
    vectors = spark.read.parquet(f"{sf01}/embeddings.parquet")
    rows = vectors.collect()
    ids, matrix = np.array([row.vec_id for row in rows]), np.array([row.embedding for row in rows], float)
    found = routing.search(vectors, F.col("vec_id") % 20 == 0, rows_per_part=50).groupBy("query_id").agg(F.collect_set("vec_id").alias("near")).collect()
    hits = []
    for row in found:
        scores = np.where(ids == row.query_id, -np.inf, matrix @ matrix[ids == row.query_id][0])
        hits.append(len(set(ids[np.lexsort((ids, -scores))[:20]].tolist()) & set(row.near)) / 20)
    assert len(found) == sum(ids % 20 == 0) and np.mean(hits) >= 0.9


def test_neighbours_with_odd_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [float("nan"), 1.0]), (6, [None, 1.0]), (7, [1.0]), (None, [1.0, 1.0]), (8, [1.0, 0.0])]
    found = routing.search(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0).orderBy("rank").collect()
    assert [tuple(row) for row in found] == [(0, 1, 1, 1.0), (0, 2, 8, 1.0), (0, 3, 2, 0.5)]
    assert routing.search(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0

"""Exact ranked search of all documents for a set of text queries, by the Best Position Algorithm.

One pass over the documents keeps how often each holds the queries' terms. With the collection's
statistics these counts become whole-number impacts in the manner of BM25. Tasks then search
their own documents in blocks. In a block every term has a list of its documents, the greatest
impact first. A query reads its lists side by side, looks up each new document's impact in all
other lists, and notes for every list how far it is seen without a gap. No unseen document can
score more than the impacts at these best positions together, a closer bound than that of the
last positions read. Once the sum is strictly below the k-th score found so far, the block is
done; equal scores are still read, since they are ranked by key. The k-th score carries over from
block to block, so later blocks stop sooner. Only each task's k best rows for a query are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.batches import drop_kept, text_slices
from replenish.llm.terms import folded
from replenish.operators.ranking import top_k_per_group
from replenish.sources.scratch import stage

#: Distinct query terms that are searched at once; more are taken in several passes.
MOST_TERMS = 100_000
#: Cells (documents times terms) of a block's table of impacts, and lists' entries first read.
CELLS, FIRST_READ = 8_000_000, 16
SLICE_BYTES = 2 << 20


def distinct_terms(text: Column | str) -> Column:
    """The terms of a text, once each; none for a null one."""

    def split(texts: pa.Array) -> pa.Array:
        return pc.ascii_split_whitespace(folded(texts)[0]).cast(pa.list_(pa.string()))

    split.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.array_remove(F.array_distinct(F.arrow_udf(split, "array<string>")(text)), "")


def term_counts(text: Column, terms: list[str]) -> Column:
    """A text's number of terms, and the places in ``terms`` of those it holds with their counts."""

    def count(texts: pa.Array) -> pa.Array:
        drop_kept()
        known, parts = pa.array(terms, pa.large_string()), []
        for part in text_slices(texts, SLICE_BYTES):
            rows, sizes = folded(part)
            split = pc.ascii_split_whitespace(rows)
            words = split.flatten().dictionary_encode()
            found = pc.index_in(words.dictionary, value_set=known).fill_null(-1).to_numpy()[words.indices.to_numpy()]
            row = np.repeat(np.arange(len(part)), np.diff(split.offsets.to_numpy()))
            pairs, counts = np.unique(row[found >= 0] * np.int64(max(len(terms), 1)) + found[found >= 0], return_counts=True)
            row, term = np.divmod(pairs, max(len(terms), 1))
            offsets = pa.array(np.searchsorted(row, np.arange(len(part) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in (term, counts)]
            parts.append(pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n", "terms", "counts"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))]))

    count.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(count, "struct<n: bigint, terms: array<int>, counts: array<int>>").asNondeterministic()(text)


class Block:
    """The impact lists of some documents, and a table for looking impacts up."""

    def __init__(self, rows: pa.RecordBatch, weights: np.ndarray, documents: int, total: int):
        key, lengths, terms, counts = (rows.column(name) for name in ("key", "n", "terms", "counts"))
        self.keys = key.to_numpy(zero_copy_only=False)
        row = np.repeat(np.arange(len(rows)), terms.value_lengths().to_numpy())
        term, count = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
        norm = 10 + 90 * lengths.to_numpy() * documents // max(total, 1)
        share = 1_000_000_000 * count // (1000 * count + 8 * norm[row])
        self.table = np.zeros((len(weights), len(rows)), np.int32)
        self.table[term, row] = share
        order = np.lexsort((-share, term))
        self.rows, self.impacts = row[order], (weights[term] * share)[order]
        self.starts = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Keys and scores of all documents here that can be among the best, given the best
        ``scores`` found elsewhere, in descending order and 0 where there are fewer."""
        best, ends = self.starts[terms], self.starts[terms + 1]
        read, seen = best, np.zeros(len(self.keys), bool)
        depth, found = FIRST_READ, []
        while True:
            upto = np.minimum(read + depth, ends)
            new = np.concatenate([self.rows[first:last] for first, last in zip(read.tolist(), upto.tolist())])
            new = np.unique(new[~seen[new]])
            seen[new], read, depth = True, upto, 2 * depth
            own = weights @ self.table[terms[:, None], new]
            found.append((new, own))
            scores = -np.sort(-np.concatenate([scores, own]))[: len(scores)]
            for place, (at, last, end) in enumerate(zip(best.tolist(), read.tolist(), ends.tolist())):
                gap = np.flatnonzero(~seen[self.rows[at : min(last + depth, end)]])
                best[place] = at + gap[0] if len(gap) else min(last + depth, end)
            unread = best < ends
            if self.impacts[best[unread]].sum() < max(scores[-1], 1):
                break
        rows, own = (np.concatenate(parts) for parts in zip(*found))
        good = own >= max(scores[-1], 1)
        return self.keys[rows[good]], own[good]


def _search_tasks(counted: DataFrame, queries: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, total: int, k: int) -> DataFrame:
    """Each task's ``k`` best documents for every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_kept()
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        kind = None
        for batch in batches:
            kind, size = batch.schema.field("key").type, max(1, CELLS // max(len(weights), 1))
            for first in range(0, len(batch), size):
                block = Block(batch.slice(first, size), weights, documents, total)
                for query, terms in queries:
                    keys, scores = best.get(query, (block.keys[:0], np.empty(0, np.int64)))
                    found = block.search(terms, weights[terms], np.concatenate([scores, np.zeros(k - len(scores), np.int64)]))
                    keys, scores = np.concatenate([keys, found[0]]), np.concatenate([scores, found[1]])
                    order = np.lexsort((keys, -scores))[:k]
                    best[query] = keys[order], scores[order]
        for query, (keys, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), query)), pa.array(keys, kind), pa.array(scores)], ["query", "key", "score"])

    return counted.mapInArrow(search, f"query bigint, key {counted.schema['key'].dataType.simpleString()}, score bigint")


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, text: str = "text", key: str = "doc_id", query_key: str = "item_id") -> DataFrame:
    """The ``k`` documents that score highest for each query: ``query_key, rank, key, score``.

    Scores are positive whole numbers; equal ones are ranked by ascending key. Every row of
    ``queries`` is a query of its own, also when its key repeats; one without terms, or whose
    terms no document holds, has no result. Null and empty texts hold no terms. Documents without
    a key count in the statistics and are not returned."""
    asked = stage(queries.select(F.monotonically_increasing_id().alias("query"), F.col(query_key).alias("query_key"), distinct_terms(text).alias("terms")), "search-queries")
    passes = (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // MOST_TERMS + 1
    results = []
    for number in range(passes):
        chosen = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).select("query", "terms").collect()
        terms = sorted({term for row in chosen for term in row["terms"]})
        counted = stage(docs.select(F.col(key).alias("key"), term_counts(F.col(text), terms).alias("found")).select("key", "found.*"), "search-counts")
        documents, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holding = np.zeros(len(terms), np.int64)
        for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holding[row["term"]] = row["count"]
        weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * df + 1))) if df else 0 for df in holding.tolist()], np.int64)
        places = {term: place for place, term in enumerate(terms)}
        useful = [(row["query"], np.array([places[term] for term in row["terms"] if weights[places[term]]], np.int64)) for row in chosen]
        named = counted.where(F.col("key").isNotNull() & (F.size("terms") > 0))
        results.append(_search_tasks(named, [(query, own) for query, own in useful if len(own)], weights, documents, total, k))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    ranked = top_k_per_group(found, ["query"], [F.desc("score"), F.asc("key")], k, "rank").join(asked.select("query", "query_key"), "query")
    return ranked.select(F.col("query_key").alias(query_key), F.col("rank").cast("int").alias("rank"), F.col("key").alias(key), "score")

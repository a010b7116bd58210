"""Draw documents that resemble a target collection, by hashed n-gram importance weights.

Features are runs of one to n consecutive terms, counted in buckets by the CRC-32 of their text.
A document weighs the sum of its features' log ratios between the target's and the corpus's
bucket frequencies; seeded Gumbel noise on top makes the highest scores a weighted draw
without replacement.

Buckets come from an Aho-Corasick automaton over distinct terms, each with a space on both
sides and a payload of its CRC and length. Scanning a text yields the payloads in order. The CRC
of a longer feature follows from those of the neighbours in it, so no feature is ever built as
text. Each few megabytes of text get a dictionary of their own, so its size is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from operator import itemgetter
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.batches import text_slices
from replenish.llm.terms import folded
from replenish.operators.ranking import global_positions
from replenish.sources.scratch import stage

BUCKETS, LONGEST, LEAST_WORDS = 10_000, 1, 20
#: Bytes of text that share a dictionary, and bytes of its longest term.
SLICE_BYTES, LONGEST_TERM = 4 << 20, 100


def _applied(columns: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Linear maps of 32 bits, given by what becomes of each bit."""
    result = np.zeros_like(values)
    for bit in range(32):
        result ^= np.where(values >> np.uint32(bit) & np.uint32(1), columns[bit], np.uint32(0))
    return result


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The CRC-32 of two texts in a row, from that of each and the second one's length in bytes."""
    shift = np.array([crc32(b"\0", 1 << bit) ^ crc32(b"\0") for bit in range(32)], np.uint32)
    for bit in range(int(length.max(initial=0)).bit_length()):
        first = np.where(length >> bit & 1, _applied(shift, first), first)
        shift = _applied(shift, shift)
    return first ^ second


def term_payloads(texts: pa.Array) -> Iterator[np.ndarray]:
    """The CRC and length of each text's terms in order, from a dictionary of all that these
    texts hold. A text with a term too long for the dictionary is hashed term by term."""
    rows, counts = folded(texts)
    terms = pc.unique(pc.ascii_split_whitespace(rows).flatten())
    sizes = pc.binary_length(terms).to_numpy()
    terms = terms.filter(pa.array((sizes > 0) & (sizes <= LONGEST_TERM))).to_pylist()
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(f" {term} ", _payload(term))
    automaton.make_automaton()
    for row, count in zip(rows.to_pylist(), counts.tolist()):
        found = np.fromiter(map(itemgetter(1), automaton.iter(f" {row}")), np.int64) if count and terms else np.empty(0, np.int64)
        yield found if len(found) == count else np.array([_payload(term) for term in row.split(" ") if term], np.int64)


def _payload(term: str) -> int:
    data = term.encode()
    return len(data) << 32 | crc32(data)


def feature_crcs(payloads: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """The CRCs of all runs of one to ``longest`` neighbouring terms, joined by one space."""
    words, lengths = (payloads & 0xFFFFFFFF).astype(np.uint32), payloads >> 32
    runs, found = words, [words]
    for size in range(2, min(longest, len(words)) + 1):
        spaced = joined_crc(runs[:-1], np.uint32(crc32(b" ")), np.ones(len(runs) - 1, np.int64))
        runs = joined_crc(spaced, words[size - 1 :], lengths[size - 1 :])
        found.append(runs)
    return np.concatenate(found)


def hashed_features(text: Column | str, buckets: int = BUCKETS, longest: int = LONGEST) -> Column:
    """A text's number of terms, ``n_words``, and the buckets of all its features."""

    def hashed(texts: pa.Array) -> pa.Array:
        rows = [payloads for part in text_slices(texts, SLICE_BYTES) for payloads in term_payloads(part)]
        found = [feature_crcs(payloads, longest) % np.uint32(buckets) for payloads in rows]
        offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
        own = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int32), *found]).astype(np.int32)))
        return pa.StructArray.from_arrays([pa.array([len(payloads) for payloads in rows], pa.int64()), own], ["n_words", "buckets"])

    hashed.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(hashed, "struct<n_words: bigint, buckets: array<int>>").asNondeterministic()(text)


def bucket_counts(features: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall into each bucket. Tasks add up their own first, and
    one number for each bucket reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "features"])

    sums = features.select("buckets").mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features").alias("features"))
    result = np.zeros(buckets, np.int64)
    for row in sums.collect():
        result[row["bucket"]] = row["features"]
    return result


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of smoothed frequencies in target and corpus, rounded down."""
    corpus_size, target_size = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([floor(1000 * log((t + 1) * corpus_size / ((s + 1) * target_size))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def _weight(features: Column, gains: np.ndarray) -> Column:
    def weigh(rows: pa.Array) -> pa.Array:
        sizes = rows.value_lengths().to_numpy()
        sums = np.concatenate([[0], np.cumsum(gains[rows.flatten().to_numpy()])])
        ends = np.cumsum(sizes)
        return pa.array(sums[ends] - sums[ends - sizes])

    weigh.__annotations__ = {"rows": pa.Array, "return": pa.Array}
    return F.arrow_udf(weigh, "bigint")(features)


def _noise(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the seed and the row's key."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("bigint")


def importance_sample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    seed: int = 2024,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    longest: int = LONGEST,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Score every document and rank the drawn ones: ``key, n_features, weight, score, rank``.

    ``percent`` of the documents with at least ``least_words`` terms are drawn, those with the
    highest scores, equal ones by smaller key; ``rank`` counts them from 1 and is null for the
    others. Null and empty texts have no features, weigh 0 and are never drawn. Rows that repeat
    a key have the same noise. An empty target leaves the rarest features ahead; no documents give no rows."""
    features = stage(docs.select(F.col(key).alias("key"), hashed_features(text, buckets, longest).alias("found")).select("key", "found.*"), "importance-features")
    wanted = bucket_counts(target.select(hashed_features(text, buckets, longest).alias("found")).select("found.buckets"), buckets)
    weight = _weight(F.col("buckets"), bucket_gains(bucket_counts(features, buckets), wanted))
    found = features.select("key", (F.col("n_words") >= least_words).alias("fits"), F.size("buckets").cast("bigint").alias("n_features"), weight.alias("weight"))
    scored = stage(found.withColumn("score", F.col("weight") + _noise(F.col("key"), seed)), "importance-scores")
    drawn = scored.where("fits").count() * percent // 100
    ranked = global_positions(scored, [F.desc("fits"), F.desc("score"), F.asc("key")], "place")
    rank = F.when(F.col("fits") & (F.col("place") <= drawn), F.col("place"))
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", rank.alias("rank"))

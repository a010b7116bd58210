"""Similarity join of texts on their word n-grams.

MinHash signatures are cut into bands; texts that agree in a whole band meet in a bucket,
where their full n-gram sets are compared. Texts with the same n-gram set are one node of
this join, however many there are. Buckets are compared in blocks of bounded size, each
pair in the first band that it shares, and a block reports how many links each text has and
which texts hang together, not the pairs, so that results grow with the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.llm.batches import drop_kept, text_slices
from replenish.llm.components import components
from replenish.llm.names import unused
from replenish.llm.shingles import mix64, ngram_sets
from replenish.sources.scratch import stage

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
#: Texts of a bucket that are compared with each other at once.
BLOCK = 1_000
_CHUNK = 4_096


def choose_bands(similarity: float, recall: float, most: int = 20) -> tuple[int, int]:
    """Bands and rows: as many rows as ``most`` bands allow, so that a pair of just this
    ``similarity`` shares a band with probability ``recall``."""
    for rows in range(16, 0, -1):
        bands = ceil(log(1 - recall) / log(1 - similarity**rows)) if similarity < 1 else 1
        if bands <= most:
            return bands, rows
    return most, 1


def _band_hashes(grams: np.ndarray, factors: np.ndarray, rows: int) -> np.ndarray:
    least = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(grams), _CHUNK):
        np.minimum(least, (grams[at : at + _CHUNK, None] * factors).min(axis=0), out=least)
    weights = np.arange(1, 2 * rows, 2, dtype=np.uint64)
    return mix64((mix64(least).reshape(-1, rows) * weights).sum(axis=1, dtype=np.uint64))


def signature(text: Column | str, words: int, bands: int, rows: int) -> Column:
    """Two hashes that name the text's n-gram set, and one hash for each band; null without words."""
    factors = np.random.default_rng(5).integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    salt = np.uint64(0x5851F42D4C957F2D)

    def sign(texts: pa.Array) -> pa.Array:
        drop_kept()
        sets = [grams for part in text_slices(texts) for grams in ngram_sets(part, words)]
        known = np.array([len(grams) > 0 for grams in sets], bool)
        first = np.array([mix64(grams).sum(dtype=np.uint64) for grams in sets], np.uint64).view(np.int64)
        second = np.array([mix64(grams ^ salt).sum(dtype=np.uint64) for grams in sets], np.uint64).view(np.int64)
        hashes = [_band_hashes(grams, factors, rows).view(np.int64) for grams in sets]
        flat = np.concatenate(hashes) if hashes else np.empty(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands), pa.array(flat))
        return pa.StructArray.from_arrays([pa.array(first), pa.array(second), lists], ["a", "b", "bands"], mask=pa.array(~known))

    sign.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(sign, "a bigint, b bigint, bands array<bigint>")(text)


def gram_set(text: Column | str, words: int) -> Column:
    """The n-gram set as 32-bit hashes, packed into bytes."""

    def pack(texts: pa.Array) -> pa.Array:
        sets = (grams for part in text_slices(texts) for grams in ngram_sets(part, words))
        return pa.array([np.unique(grams.astype(np.uint32)).tobytes() for grams in sets], pa.binary())

    pack.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(pack, "binary")(text)


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """For every two sets, how many values they share."""
    sizes = np.array([len(values) for values in sets])
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    starts = np.flatnonzero(np.diff(values, prepend=values[:1] + np.uint32(1)))
    runs = np.diff(starts, append=len(values))
    column = np.repeat(np.cumsum(runs > 1) - 1, runs)
    common = np.repeat(runs > 1, runs)
    owner, column = owner[common], column[common]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _CHUNK):
        low, high = np.searchsorted(column, [first, first + _CHUNK])
        held = np.zeros((len(sets), _CHUNK if len(sets) > 64 else int(column[high - 1]) - first + 1), np.float32)
        held[owner[low:high], column[low:high] - first] = 1
        shared += held @ held.T
    return shared


def compare_block(block: dict[str, np.ndarray | list], similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes with a link, the least node each hangs together with here, and their links.

    ``block`` holds one part of a bucket, or two that are compared with each other only."""
    node, at = np.unique(block["node"], return_index=True)
    part, bands, copies = block["part"][at], block["bands"][at], block["copies"][at]
    sets = [np.frombuffer(block["grams"][k], np.uint32) for k in at]
    shared, sizes = shared_counts(sets), np.array([len(values) for values in sets])
    linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
    np.fill_diagonal(linked, False)
    if block["low"] != block["high"]:
        linked &= part[:, None] != part
    for earlier in range(block["band"]):
        linked &= bands[:, None, earlier] != bands[:, earlier]
    root = np.arange(len(node))
    while True:
        lower = np.minimum(root, np.where(linked, root, len(node)).min(axis=1, initial=len(node)))
        if (lower == root).all():
            break
        root = lower
    some = linked.any(axis=1)
    return node[some], node[root[some]], (linked * copies).sum(axis=1)[some]


_BLOCK_KEY = ("band", "hash", "low", "high")


def _compare(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    """Compare the blocks of a stream that is sorted by block."""

    def result(table: pa.Table, key: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        columns = {name: table[name].to_numpy() for name in ("node", "part", "copies")}
        bands = np.array(table["bands"].combine_chunks().flatten()).reshape(table.num_rows, -1)
        block = columns | {"bands": bands, "grams": table["grams"].to_pylist(), "band": key[0], "low": key[2], "high": key[3]}
        return compare_block(block, similarity)

    def emit(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*found)], ["node", "root", "links"])

    kept: list[pa.Table] = []
    key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = np.column_stack([table[name].to_numpy() for name in _BLOCK_KEY])
        starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        found = []
        for first, last in zip([0, *starts.tolist()], [*starts.tolist(), len(keys)]):
            own = tuple(keys[first].tolist())
            if own != key and kept:
                found.append(result(pa.concat_tables(kept), key))
                kept = []
            key = own
            kept.append(table.slice(first, last - first))
        if found:
            yield emit(found)
    if kept:
        yield emit([result(pa.concat_tables(kept), key)])


def _classes_of_rows(numbered: DataFrame, text: str, key: str, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """For each row of a stored table with row numbers in ``_row``: its number and key, the row with the
    least key of its class as ``first``, and ``n_links``. ``first`` is null for a text without words."""
    bands, rows = choose_bands(similarity, recall)
    signed = stage(
        numbered.select("_row", F.col(key).cast("bigint").alias("key"), signature(F.col(text), words, bands, rows).alias("s")).select("_row", "key", "s.*"),
        "similar-signed",
    )
    first = F.struct(F.col("key").isNull().alias("unnamed"), "key", "_row")
    nodes = stage(
        signed.where("a IS NOT NULL").groupBy("a", "b").agg(
            F.min("_row").alias("node"), F.min(first).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands")
        ),
        "similar-nodes",
    )
    placed = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    crowded = placed.groupBy("band", "hash").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    meeting = placed.join(crowded, ["band", "hash"]).groupBy("node").agg(F.collect_list(F.struct("band", "hash", "size")).alias("buckets"))
    meeting = stage(meeting.join(nodes.select("node", "copies", "bands"), "node"), "similar-meeting")

    texts = numbered.select(F.col("_row").alias("node"), F.col(text).alias("text"))
    members = texts.join(meeting, "node").withColumn("grams", gram_set("text", words)).drop("text")
    members = members.withColumn("bucket", F.explode("buckets")).select("node", "copies", "bands", "grams", "bucket.*")
    parts = F.ceil(F.col("size") / BLOCK)
    members = members.withColumn("part", F.pmod(F.xxhash64("node"), parts)).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    members = members.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    blocks = members.select(*_BLOCK_KEY, "part", "node", "copies", "bands", "grams").repartition(*_BLOCK_KEY).sortWithinPartitions(*_BLOCK_KEY)
    found = stage(
        blocks.mapInArrow(lambda batches: _compare(batches, similarity), "node bigint, root bigint, links bigint"), "similar-found"
    )

    roots = components(found, "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = stage(
        nodes.select("a", "b", "node", "first", "copies")
        .join(links, "node", "left")
        .join(roots, "node", "left")
        .select("a", "b", F.coalesce("root", "node").alias("root"), "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")),
        "similar-classes",
    )
    named = classes.join(classes.groupBy("root").agg(F.min("first").alias("least")), "root").select("a", "b", F.col("least").alias("first"), "n_links")
    return signed.drop("bands").join(stage(named, "similar-named"), ["a", "b"], "left").select("_row", "key", "first", F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _number_rows(docs: DataFrame, name: str = "_row") -> DataFrame:
    """Rows are told apart by a stored number, as keys may repeat or be null."""
    return stage(docs.withColumn(name, F.monotonically_increasing_id()), "similar-rows")


def similarity_classes(docs: DataFrame, text: str = "text", key: str = "doc_id", **options: float) -> DataFrame:
    """For each row its ``key``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other rows whose n-gram sets have at least this Jaccard
    ``similarity`` to the row's own, exact copies included; a class holds all rows joined by
    links, and its id is its least key, null if no row has one. A text without words has no
    link and is its own class, as is a row that no other resembles. Keys are whole numbers and
    may repeat. Options are ``words``, ``similarity`` and ``recall``."""
    found = _classes_of_rows(_number_rows(docs.select(key, text)), text, key, **options)
    return found.select("key", F.when(F.col("first").isNull(), F.col("key")).otherwise(F.col("first.key")).alias("class_id"), "n_links")


def first_of_each_class(docs: DataFrame, text: str = "text", key: str = "doc_id", **options: float) -> DataFrame:
    """Keep one row of each class, with all columns: that with the least key, or any if several
    share it or none has one. Texts without words all stay."""
    own = unused("_row", docs.columns)
    numbered = _number_rows(docs, own)
    classes = _classes_of_rows(numbered.select(F.col(own).alias("_row"), key, text), text, key, **options)
    later = stage(classes.where("first._row <> _row").select(F.col("_row").alias(own)), "similar-later")
    return numbered.join(later, own, "left_anti").drop(own)

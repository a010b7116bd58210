"""Ready-to-run jobs on corpus tables: each takes the session and the folder of the tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html), ``embeddings`` (vec_id, embedding) and ``benchmark`` (item_id,
text). Results that would
repeat whole texts carry digests of them instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm import archive, language, lexical, licences, main_text, mixture, quality, resample, routing, shards, similar, token_counts, word_bpe
from replenish.sources.tables import read_table

SHARDS = 40
#: Texts of more tokens than this don't fit into one training sequence.
SEQUENCE_TOKENS = 2048


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The contents of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return token_counts.read_tokenizer(name, folder).decode()


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, from a model that a quarter of them, held out, didn't teach."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.identify("text", model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licences that every document names, the best match first."""
    scanned = licences.scan(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    found = F.sort_array(F.transform("licences", lambda one: F.struct(one["dice"].alias("dice"), one["licence"].alias("licence"))), asc=False)
    return scanned.select("doc_id", found.alias("found")).select(
        "doc_id", F.get("found", F.lit(0))["licence"].alias("licence"), F.get("found", F.lit(0))["dice"].alias("dice"), F.array_distinct("found.licence").alias("licences")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether base and learned rules keep it."""
    docs = read_table(spark, sf_dir, "documents")
    judged = quality.judge(docs, quality.fit(docs, read_table(spark, sf_dir, "labels")))
    verdict = F.col("quality_verdict")
    return judged.select(
        "doc_id", *[verdict[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")]
    )


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every page into seekable archives and report each record as read back from them."""
    pages = read_table(spark, sf_dir, "pages")
    index = archive.write_archive(pages, archive.archive_folder(pages))
    records = archive.read_archive(index)
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return routing.search(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, sf_dir, "pages")
    texts = pages.select("page_id", "url", main_text.main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    report = mixture.mixture_report(read_table(spark, sf_dir, "documents"))
    return report.withColumnRenamed("key", "doc_id")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document its class of near duplicates and its number of links to others."""
    return similar.similarity_classes(read_table(spark, sf_dir, "documents")).withColumnRenamed("key", "doc_id")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text decoded from them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded = word_bpe.encode_texts(docs, tokenizer_definition(), back="decoded")
    return _token_digests(encoded.select("doc_id", "token_ids", "decoded"))


def _token_digests(encoded: DataFrame) -> DataFrame:
    ids = F.col("token_ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in a reproducible shuffle over 40 shards of equal row counts."""
    placed = shards.assign_shards(read_table(spark, sf_dir, "documents"), SHARDS)
    return placed.select(
        F.col("key").alias("doc_id"), "size", F.col("checksum").alias("text_crc32"), F.lit("rows").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical.ranked_search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many bytes and tokens every document has, and whether it overflows one sequence."""
    docs = read_table(spark, sf_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count("text", token_counts.read_tokenizer("word_bpe_49k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def benchmark_like_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    return resample.importance_sample(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))

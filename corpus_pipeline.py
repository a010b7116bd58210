"""From raw documents to token ids: the corpus pipeline as a list of stages.

Every stage takes the session, the documents that the one before kept, and the folder of the
tables, and returns a DataFrame. Stages are written out and read again in between, so that a
lost executor never sends the work back past the last finished stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.llm import jobs, language, mixture, quality, similar, word_bpe
from replenish.llm.names import unused
from replenish.sources.scratch import stage
from replenish.sources.tables import read_table

#: Below this share the most probable language counts as unsure.
LEAST_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    model = language.train(docs)
    own = unused("_found", docs.columns)
    found = docs.withColumn(own, language.identify("text", model))
    sure = (F.col(f"{own}.lang_pred") != language.UNDETERMINED) & (F.col(f"{own}.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(sure).drop(own)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and the rules learned from labels."""
    rules = quality.fit(docs, read_table(spark, sf_dir, "labels"))
    own = unused("_verdict", docs.columns)
    return quality.judge(docs, rules, name=own).where(f"{own}.kept").drop(own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return similar.first_of_each_class(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and thin out documents so that sources reach their target weights."""
    return mixture.mix(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    encoded = word_bpe.encode_texts(docs, jobs.tokenizer_definition())
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

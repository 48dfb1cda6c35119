"""Prepares the ``documents`` table for language-model training.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and returns a DataFrame; it works on
all that the step before kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.llm.byte_bpe import encode_documents
from martlet.llm.decontamination import drop_leaks
from martlet.llm.exact_dedup import drop_copies
from martlet.llm.near_dedup import drop_near_copies
from martlet.llm.toxicity import TOXIC, score_toxicity, train_on_tables
from martlet.sources import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    own = {name: f"__{name}" for name in ("score", "predicted")}
    scored = score_toxicity(docs.withColumnsRenamed(own), train_on_tables(spark, tables_dir, docs))
    return scored.where(scored["score"] < TOXIC).select(*[scored[own.get(c, c)].alias(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document for each text that differs in more than white space."""
    return drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its shingles of five words."""
    return drop_near_copies(docs, words=5)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with its id, language and source."""
    return encode_documents(docs).select("doc_id", "lang", "source", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; what each one keeps is saved before the next one reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs

"""Prepare a corpus for training: keep texts in a known language, drop exact and
near duplicates, drop texts that hold benchmark passages, and pack the rest.

Each stage takes (spark, docs, data_dir) and returns what it keeps, which is
written and read again before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelake.llm.common import materialize, table
from procurelake.llm.decontamination import find_passages
from procurelake.llm.exact_dedup import drop_exact_duplicates
from procurelake.llm.jaccard_join import drop_similar_documents
from procurelake.llm.language_id import UNDETERMINED, fit_on_documents, identify_languages
from procurelake.llm.packing import pack_documents
from procurelake.llm.tokens import read_tokenizer, tokenizer_path

#: Text that no language's model codes in fewer bits than its bytes have.
RAW_BITS = 8.0


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_key`` from identifier and text, since identifiers may be
    null or repeated."""
    return docs.withColumn("row_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is no ``id`` of ``rejected``."""
    keys = rejected.select(F.col("id").alias("row_key")).distinct()
    return _with_row_key(docs).join(keys, "row_key", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or in none of the languages known from
    ``lang``."""
    found = identify_languages(_with_row_key(docs), fit_on_documents(docs), id_col="row_key")
    unknown = (F.col("lang_pred") == UNDETERMINED) | (F.col("bits_per_byte") >= RAW_BITS)
    return _without(docs, found.where(unknown))


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return drop_similar_documents(docs).select(docs.columns)


def keep_texts_without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    found = find_passages(_with_row_key(docs), table(spark, data_dir, "benchmark"), id_col="row_key").where(F.size("spans") > 0)
    return _without(docs, found)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return pack_documents(docs, read_tokenizer(tokenizer_path("byte_bpe_50k.json")), end_id=2)


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("benchmark passages", keep_texts_without_benchmark_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs

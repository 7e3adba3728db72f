"""Jobs over the text tables: each takes a session and the folder of the tables and returns a result per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm import (
    bpe, chat_templates, dart_minhash, decontamination, language, licences, metric_search, packing, page_text, seed_extend, suffix_arrays)
from opsight.sources.tables import table_path


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces of all tokenised documents and their places in sequences of 2048 tokens."""
    return packing.pack_documents(_read(spark, base_dir, "documents"))


def remove_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur anywhere else."""
    return seed_extend.digest(seed_extend.remove_passages(_read(spark, base_dir, "documents")))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations with the chat template, and digest what can be read back from the result."""
    return chat_templates.read_back(chat_templates.format_conversations(turns))


def scan_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that each document states."""
    return licences.scan_licences(_read(spark, base_dir, "documents"))


def remove_repeated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that start earlier in the collection."""
    return suffix_arrays.digest(suffix_arrays.remove_repeats(_read(spark, base_dir, "documents")))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return dart_minhash.near_duplicates(_read(spark, base_dir, "documents"))


def find_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie in 13-word passages of the benchmark."""
    return decontamination.digest(decontamination.find_contamination(
        _read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark")))


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each web page."""
    return page_text.extract_pages(_read(spark, base_dir, "pages"))


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return language.identify(_read(spark, base_dir, "documents"), held_out)


def search_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every twentieth embedding."""
    vectors = _read(spark, base_dir, "embeddings").select(
        "vec_id", metric_search.whole_numbers(F.col("embedding")).alias("vector"))
    return metric_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def encode_documents(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Token ids of each document's text and the text they decode to, as digests."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.round_trip(_read(spark, base_dir, "documents"), bpe.load_vocabulary(spark, path))

"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns the documents it keeps, with the
columns of ``docs``; the last returns packed pieces.  `run` writes every stage as Parquet
to the shared folder, so a lost executor costs a stage's tasks and not the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm import dart_minhash, decontamination, language, packing, suffix_arrays
from opsight.session import scratch_path
from opsight.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language the model rejects."""
    model = language.train(docs)
    return docs.filter(language.predicted(F.col("text"), model)["accepted"])


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id of its own for every row; the given one is kept as ``_doc_id``.

    Where ids are missing or shared, rows are numbered by their place in the files instead, so ``docs``
    must come from a stored table.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    own = F.col("doc_id") if rows == ids else F.monotonically_increasing_id()
    return docs.withColumn("_doc_id", F.col("doc_id")).withColumn("doc_id", own)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each class of near copies; rows that share an id, or have none, count each on its own."""
    rows = with_row_ids(docs)
    copies = dart_minhash.near_duplicates(rows.select("doc_id", "text")).filter("doc_id <> class_id").select("doc_id")
    return rows.join(copies, "doc_id", "left_anti").withColumn("doc_id", F.col("_doc_id")).select(docs.columns)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 100 bytes that start in an earlier row or place; a row of which nothing is left goes.

    Rows without such strings, null texts included, stay as they are.
    """
    rows = with_row_ids(docs)
    cut = suffix_arrays.remove_repeats(rows.select("doc_id", "text"), whole_characters=True)
    cut = cut.select("doc_id", F.decode("kept", "UTF-8").alias("_kept"), F.col("n_removed").alias("_removed"))
    # The text itself travels once, on the side that was cut.
    others = rows.withColumn("_filled", F.col("text").isNotNull()).drop("text")
    joined = others.join(cut, "doc_id").filter("_removed = 0 or _kept <> ''")
    new = {"doc_id": F.col("_doc_id"), "text": F.when(F.col("_filled"), F.col("_kept")),
           "n_chars": F.when(F.col("_removed") > 0, F.length("_kept")).otherwise(F.col("n_chars")).cast("long")}
    return joined.select([new[c].alias(c) if c in new else F.col(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows of which a twentieth or more lies in benchmark passages; a null text has none."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    rows = with_row_ids(docs)
    found = decontamination.find_contamination(rows.select("doc_id", "text"), benchmark).filter("contaminated").select("doc_id")
    return rows.join(found, "doc_id", "left_anti").withColumn("doc_id", F.col("_doc_id")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack what is left."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

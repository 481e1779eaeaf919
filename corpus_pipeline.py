"""From crawled documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns documents
again; the last returns the packed pieces.  Between stages the documents are
written as Parquet, so a lost executor never sends work back past a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import contamination, languages, near_duplicates, packing, secrets
from quarry.session import new_run_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in a language; those without any letter go.

    Learned from the stated languages.  If there are none to learn from, every
    text with a letter is kept.
    """
    learned = languages.prototypes(docs)
    if not learned:
        return languages.with_letters(docs)
    row = docs.select(F.struct("*").alias("row"), "text")
    return languages.identify(row, learned).where(F.col("lang_pred") != languages.UNKNOWN).select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_per_group(docs, shingle=3, max_distance=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return contamination.without_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its credentials masked."""
    return secrets.mask(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences."""
    return packing.pack(docs, packing.read_ranks())


STAGES = [
    ("language", known_language),
    ("near duplicates", distinct_documents),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

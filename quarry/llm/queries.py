"""The corpus jobs over a folder of tables, one function of ``(spark, folder)`` each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import (
    contamination,
    fingerprints,
    languages,
    licenses,
    likelihood,
    minhash,
    near_duplicates,
    packing,
    secrets,
    toxicity,
    url_templates,
)
from quarry.llm.languages import held_out

URL_RULES = (
    url_templates.Rule("org", "/", "allow"),
    url_templates.Rule("example.org", "/es/", "block"),
    url_templates.Rule("example.org", "/en/1", "block"),
    url_templates.Rule("com", "/fr/", "allow"),
    url_templates.Rule("com", "/de/", "block"),
)


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families each document states, with the paragraphs that say so."""
    return licenses.scan(read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words inside benchmark passages, the items concerned, and the longest match."""
    found = contamination.find_passages(
        read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark")
    )
    matches = F.col("contamination.matches")
    items = F.array_sort(F.array_distinct(matches["item_id"]))
    return found.select(
        "doc_id",
        F.col("contamination.n_words").alias("n_words"),
        contamination.hit_words().alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("contamination.hits") > 0).alias("contaminated"),
        F.array_max(matches["words"]).alias("longest_match"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how alike an edited version and the next document are."""
    return fingerprints.compare_edits(read(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: counts and places of the credentials in its text."""
    found = secrets.scan(read(spark, folder, "documents"))
    base = F.filter("spans", lambda span: span["rank"] < secrets.BASE)

    def count(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(secrets.listed(base), 256).alias("base_sha256"),
        secrets.listed(F.col("spans")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity score, learned from the labels of three quarters of the ids."""
    docs, apart = read(spark, folder, "documents"), held_out(4, 2)
    model = toxicity.learn(docs.where(~apart), read(spark, folder, "labels").where(~apart))
    scored = toxicity.score(docs, model)
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", apart.alias("held_out"), "score", predicted)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's log10-probability, learned from six sevenths of the ids."""
    apart = held_out(7, 2)
    scored = likelihood.score(read(spark, folder, "documents"), ~apart, likelihood.read_pieces())
    return scored.select(
        "doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its group of near duplicates."""
    groups = near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from four fifths of the ids."""
    docs, apart = read(spark, folder, "documents").select("doc_id", "text", "lang"), held_out(5, 0)
    learned = languages.prototypes(docs.where(~apart))
    return languages.identify(docs.select("doc_id", "text"), learned).select(
        "doc_id", apart.alias("held_out"), "lang_pred", "score"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    pieces = packing.token_pieces(read(spark, folder, "documents"), packing.read_ranks())
    return packing.placed(pieces.drop("ids"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by its host's path templates."""
    return url_templates.judge(read(spark, folder, "pages"), URL_RULES)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles and the smallest id of its group of similar documents."""
    groups = minhash.similar_groups(read(spark, folder, "documents"))
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return groups.select("doc_id", "n_shingles", "component_id", kept.alias("kept"))

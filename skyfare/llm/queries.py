"""Each operator over a folder of tables, one function of ``(spark, data_dir)`` per job.

Models learn from the rows of fixed folds, so that the others can judge them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.llm import (decontaminate, language, neighbours, packing, phrases, quality, runs, secrets, simhash, toxicity,
                         urls)
from skyfare.sources.tables import read_table


#: Parts of the web that are taken or left whatever a page's url looks like: ``host/path`` -> verdict.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        "component_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and the share of it that is there."""
    return decontaminate.contained_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality; labels of fold 0 of 5 are held out."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality(docs, read_table(spark, data_dir, "labels").where(fold(5) != 0), "quality")
    scored = quality.score_quality(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic; labels of fold 0 of 5 are held out."""
    labels = read_table(spark, data_dir, "labels").where(fold(5) != 0)
    scored = toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language; the texts of fold 2 of 4 are held out."""
    docs = read_table(spark, data_dir, "documents")
    found = language.label_language(docs, language.fit_language(docs.where(fold(4) != 2))).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by the listed rules, or by what they teach about other urls."""
    found = urls.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return found.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "block_probability")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def word_runs(docs: DataFrame) -> DataFrame:
    """How many periodic runs each of ``docs`` has, its longest one, and digests of all runs and of the text without repeats."""
    found = runs.collapse_runs(docs)
    # The longest run; of equally long ones the first, then that with the smallest period.
    order = F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                                r["period"].cast("string")), F.lit("\n")))
    best = found.withColumn("best", F.array_min(order)).withColumn("longest", -F.col("best.less"))
    return best.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", F.col("longest").alias("length"),
        "best.period", F.expr("(1000 * longest) div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(listed, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: how many of each known shape, a digest of those, and all spans."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    shapes = ["assign", "access", "hex"]
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                                 s["end"].cast("string"))), ",")
    known = F.filter("spans", lambda s: s["kind"].isin(shapes))
    return found.select(F.col("id").alias("doc_id"), *map(count, shapes),
                        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), group_col="lang").withColumnRenamed("grp", "lang")

"""From raw documents to token ids: quality, near duplicates, benchmark leaks, personal data, BPE.

Each stage is a function of (spark, docs, root) that returns the next stage's documents;
``root`` is the dataset folder with the tables ``labels`` and ``benchmark``. ``run`` applies
them all to ``<root>/documents.parquet`` and stores what each stage keeps.

Rows with a null text or id stay unless a stage finds a reason against them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gwaspark.llm import bpe, decontamination, near_duplicates, personal_data, quality
from gwaspark.llm.queries import vocabulary_file
from gwaspark.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely bad than good by the trained classifier."""
    weights = quality.train_on_labels(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return quality.score(docs, weights).where("score >= 0.5").select(docs.columns)


def row_key() -> Column:
    """Tells rows apart by id and text, so a row without an id, or with a repeated one, is judged by itself."""
    return F.xxhash64("doc_id", "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the row with the smallest id of each near-duplicate group. Rows that repeat id and text stay once."""
    keyed = docs.withColumn("_row", row_key())
    rows = materialize(keyed.groupBy("_row").agg(F.min("doc_id").alias("id"), F.count("*").alias("n")), "rows")
    groups = near_duplicates.near_duplicates(keyed.select("_row", "text"), id_column="_row").where("n_shingles > 0")
    members = materialize(groups.select(F.col("doc_id").alias("_row"), "component_id").distinct().join(rows, "_row"), "members")
    first = F.min(F.struct(F.isnull("id"), "id", "_row"))["_row"]
    chosen = members.groupBy("component_id").agg(first.alias("_row"))
    others = materialize(members.join(chosen, "_row", "left_anti").select("_row"), "copies")
    left, repeated = keyed.join(others, "_row", "left_anti"), rows.where("n > 1").select("_row")
    once = left.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
    return left.join(repeated, "_row", "left_anti").unionByName(once).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs.select(row_key().alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    found = materialize(leaks.select(F.col("doc_id").alias("_row")).distinct(), "leaks")
    return docs.withColumn("_row", row_key()).join(found, "_row", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind, such as ``[EMAIL]``."""
    masked = personal_data.mask(docs, personal_data.train(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the packed token ids and their number; ``text`` is what the ids decode to.

    The ids are stored before they are decoded: one task doing both would keep two Python workers in memory.
    """
    encoded = materialize(bpe.encode(docs, vocabulary_file()).drop("text"), "ids")
    return bpe.decode(encoded, vocabulary_file()).withColumnRenamed("decoded", "text").withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("token_ids", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The last stage's documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name)
    return docs

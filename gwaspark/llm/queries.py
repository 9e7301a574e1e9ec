"""Each operator applied to a dataset folder laid out as ``<root>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gwaspark.llm import (
    bpe,
    decontamination,
    main_text,
    manifest,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeats,
    resampling,
    topk_search,
    url_reputation,
)

ROW_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by url rules and by its host's reputation."""
    pages = _table(spark, root, "pages")
    outcomes = url_reputation.outcomes_by_title(pages, _table(spark, root, "documents"), _table(spark, root, "labels"))
    judged = url_reputation.judge_urls(pages.select("page_id", "url"), outcomes, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "good_share", "upper_bound")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest other vectors, by inner product, of every fiftieth vector."""
    vectors = topk_search.integer_vectors(_table(spark, root, "embeddings"), "vec_id", "embedding")
    return topk_search.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def vocabulary_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    encoded = bpe.encode(documents, vocabulary_file()).drop("text")
    decoded = bpe.decode(encoded, vocabulary_file())
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by at least 85 percent."""
    return near_duplicates.near_duplicates(_table(spark, root, "documents"), words=3, percent=85)


def score_document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    weights = quality.train_on_labels(documents, _table(spark, root, "labels").where(~held_out))
    scored = quality.score(documents, weights).withColumn("held_out", held_out)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return decontamination.find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts by kind, the spans, and a digest of those from patterns."""
    documents = _table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find(documents, personal_data.train(documents))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select(
        "doc_id",
        *(count(kind) for kind in personal_data.KINDS),
        F.sha2(listed(F.filter("spans", lambda s: s["by_pattern"])), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    extracted = main_text.extract(pages, "html", "text")
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def remove_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Remove from every document each byte of a 100-byte string that also starts earlier."""
    removed = repeats.remove_repeats(_table(spark, root, "documents"), repeats.byte_tokens, 100)
    return removed.select("doc_id", F.col("n_tokens").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove from every document each word of a 20-word passage that also starts earlier."""
    removed = repeats.remove_repeats(_table(spark, root, "documents"), repeats.word_tokens, 20, b" ")
    return removed.select("doc_id", F.col("n_tokens").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def draw_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those whose words are like the benchmark's."""
    return resampling.resample(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def verify_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digest and proof of every document, checked again after the texts of a fifth were put in lower case."""
    documents = _table(spark, root, "documents").select(*ROW_FIELDS)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, manifest.row_digest(*map(F.col, ROW_FIELDS[:-1]), lowered))
    rows = documents.select("doc_id", "source", manifest.row_digest(*map(F.col, ROW_FIELDS)).alias("digest"), changed.alias("changed"))
    proven = manifest.prove(rows)
    return proven.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        F.get("roots", 0).alias("subroot"),
        F.get("roots", 1).alias("root"),
        F.sha2(manifest.proof_text(F.col("proof")).cast("binary"), 256).alias("proof_sha256"),
        manifest.fold(F.coalesce("changed", "digest"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    made = packing.pieces(_table(spark, root, "documents"), vocabulary)
    return packing.pack(made.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))

"""Queries that run each corpus operator on a data directory and return one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.llm.decontamination import find_leaks
from swelter.llm.embeddings import group_similar_vectors
from swelter.llm.language import train_language_model
from swelter.llm.minhash import SimilarityConfig, group_near_duplicates
from swelter.llm.mixing import plan_mix, round_robin_weights
from swelter.llm.pii import PATTERN_KINDS, learn_tagger
from swelter.llm.pitman_yor import score_texts
from swelter.llm.quality import train_quality_model
from swelter.llm.suffixes import remove_repeats
from swelter.llm.tables import in_fold, read_corpus_table
from swelter.llm.texts import word_count

SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY_SCORE = 0.3


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a mix of 150% of the corpus (at most two copies)."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    mix_plan = plan_mix(
        docs, round_robin_weights(SOURCE_WEIGHTS), budget=1.5, max_repeats=2
    )
    return mix_plan.withColumn("size", word_count("text")).select(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        (F.col("size") * F.col("mix.copies")).alias("taken"),
        "mix.copies",
        "source",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with matched items and minimum edit distance."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's main language and mixture, holding out a quarter from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = train_language_model(docs.where(~held_out)).identify("text")
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        F.to_json(F.map_from_entries("found.mixture")).alias("mixture"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of a good label, holding out a fifth of the labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    model = train_quality_model(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )
    return docs.select("doc_id", model.assess("text").alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        "found.score",
        (F.col("found.score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
        F.size("found.attention").alias("n_passages"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, SimilarityConfig(shingle_words=2, percent=80))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and group vectors within each label, using a cosine similarity threshold of 0.98."""
    return group_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pattern_spans = F.filter("found", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return docs.select("doc_id", learn_tagger(docs).find("text").alias("found")).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
        F.size("found").cast("bigint").alias("n_spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity, holding out a seventh from training."""
    scores = score_texts(
        read_corpus_table(spark, data_dir, "documents"), ~in_fold(2, 7)
    )
    return scores.select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that also occur in an earlier document.

    Returns each document's removed byte and span counts, and a digest of the remaining text.
    """
    return remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), length=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

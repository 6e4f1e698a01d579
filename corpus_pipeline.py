"""Build a training data mix from raw documents in five stages.

Each stage consumes the previous stage's output. Results are written to shared storage as Parquet
and read back, so losing an executor never forces an earlier stage to be recomputed.

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swelter.llm.decontamination import drop_contaminated
from swelter.llm.language import train_language_model
from swelter.llm.minhash import drop_near_duplicates
from swelter.llm.mixing import explode_copies, plan_mix, round_robin_weights
from swelter.llm.pii import learn_tagger
from swelter.llm.queries import SOURCE_WEIGHTS
from swelter.llm.tables import read_corpus_table
from swelter.session import build_session
from swelter.workspace import new_folder_path

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has no majority language.

    The model is trained on the ``lang`` column. If that column is entirely null, there are no
    labels to train on, so only documents without letters are dropped.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(model.identify("text")["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest ID per group. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    redacted = docs.withColumn("text", learn_tagger(docs).redact("text"))
    return redacted.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, numbering each document's copies in ``copy_no``."""
    return explode_copies(plan_mix(docs, round_robin_weights(SOURCE_WEIGHTS)))


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir``. An empty table gives an empty result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    staging_dir = new_folder_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.data).write.parquet(
        arguments.output
    )

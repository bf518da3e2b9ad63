"""The corpus pipeline: from raw documents to a training mix.

Every stage takes (spark, docs, folder of the tables) and returns the documents
for the next one, which reads them from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.duplicates import drop_near_duplicates
from campaignlens.llm.leaks import drop_leaks
from campaignlens.llm.mixing import letter_quality, mix_sources, word_count
from campaignlens.llm.quality import drop_poor_text, trusted_documents
from campaignlens.llm.repeats import drop_repeated_passages
from campaignlens.sources.tables import fresh_path, materialize_table


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like trusted text of their language."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_poor_text(docs, trusted_documents(docs, labels))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; ``n_chars`` follows the text."""
    cut = drop_repeated_passages(docs).drop("n_words", "n_removed")
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of sources: each document as often as it is taken, numbered by ``epoch``."""
    mixed = mix_sources(docs, word_count(), letter_quality()).filter("copies > 0")
    return mixed.withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns, "epoch")


STAGES = [("text quality", keep_good_text), ("near duplicates", keep_one_of_each), ("repeated passages", cut_repeats),
          ("benchmark leaks", keep_unleaked), ("source mix", mix)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, each on what the one before it stored."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir), fresh_path(spark, name.replace(" ", "-")))
    return docs

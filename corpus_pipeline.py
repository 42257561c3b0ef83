"""From raw documents to training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, folder of the tables) and returns the documents that go on, with
all their columns; the last returns the packed pieces. `run` applies them to the table
`documents` and writes each result as Parquet, from which the next stage reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.llm.decontamination import find_leaks
from platewise.llm.ngram_join import keep_one
from platewise.llm.packing import pack_documents
from platewise.llm.quality import rate, train
from platewise.llm.queries import vocabulary
from platewise.llm.substring_dedup import remove_repeats
from platewise.llm.tables import wide_rows
from platewise.sources.sinks import materialize
from platewise.sources.tables import read_table

#: Documents that score below this are dropped.
LEAST_QUALITY = 0.3


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of low quality, as the quality labels mark it.

    The result is written here, so that tasks hold few whole texts at a time while they rate them.
    """
    with wide_rows(spark):
        model = train(docs, read_table(spark, sf_dir, "labels"), F.lit(True))
        good = rate(docs, model, "quality_score").filter(F.col("quality_score") >= LEAST_QUALITY)
        return materialize(good.select(*docs.columns), "good-text")


def distinct_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return keep_one(docs)


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has too."""
    left = remove_repeats(docs, size=50).select(*docs.columns)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(materialize(leaks, "leaking-documents"), "doc_id", "left_anti").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences of 2048."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


STAGES = [("quality", good_text), ("near duplicates", distinct_text), ("repeated passages", fresh_passages),
          ("benchmarks", without_benchmarks), ("packing", training_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs

"""From raw documents to a training order, in five stages.

Each stage takes the documents its predecessor kept and returns those it
keeps, with the same columns; the last one returns them in training order.
``run`` writes every stage's result as Parquet in the folder that the cluster
shares, so a stage that fails can start again from the one before.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slopekit.llm.decontaminate import find_benchmark_items
from slopekit.llm.identifiers import mask_identifiers
from slopekit.llm.jaccard import near_duplicates
from slopekit.llm.language import UNKNOWN, fit_languages, identify_languages
from slopekit.llm.mixing import mix_sources
from slopekit.llm.tables import shared_folder, word_count
from slopekit.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language: null texts and texts without a letter.

    The model learns from the labelled documents themselves. Without any label
    there is no known language, and all documents with a text stay.
    """
    model = fit_languages(docs, "text", "lang", "doc_id")
    if not model.languages:
        return docs.where(F.regexp_count("text", F.lit(r"\p{L}")) > 0)
    found = identify_languages(docs, "text", model, keep=docs.columns, pred="_found", score="_score")
    return found.where(F.col("_found") != UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and repeated rows once."""
    groups = near_duplicates(docs, "text", "doc_id")
    spare = groups.where(F.col("component_id") != F.col("doc_id")).select("doc_id").distinct()
    kept = docs.join(spare, "doc_id", "left_anti").withColumn("_mark", F.xxhash64("text"))
    return kept.dropDuplicates(["doc_id", "_mark"]).select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    found = find_benchmark_items(docs, "text", "doc_id", benchmark, "text", "item_id")
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal identifiers in the texts by their kind; every document stays."""
    masked = mask_identifiers(docs, "text", "doc_id")
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents to their source's target and sort them by their ``position`` in the run, from 0 to 1."""
    sized = docs.select("doc_id", "source", word_count("text").alias("size"))
    plan = mix_sources(sized, "doc_id", "source", "size").where(F.size("positions") > 0)
    plan = plan.select(F.col("doc_id").alias("_id"), "positions").dropDuplicates(["_id"])
    taken = docs.join(plan, F.col("doc_id").eqNullSafe(F.col("_id"))).select(*docs.columns, F.explode("positions").alias("position"))
    return taken.orderBy("position", "doc_id")


STAGES = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("personal data", mask_personal_data),
    ("training order", order_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the result of the last."""
    work = os.path.join(shared_folder(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

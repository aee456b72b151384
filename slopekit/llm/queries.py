"""Corpus jobs over a folder of tables, each a function of (spark, folder)."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slopekit.llm.boilerplate import extract_main_text
from slopekit.llm.decontaminate import find_benchmark_items
from slopekit.llm.fingerprints import fingerprint_text, likeness, with_fingerprint, with_next
from slopekit.llm.identifiers import KINDS, find_identifiers
from slopekit.llm.jaccard import near_duplicates
from slopekit.llm.language import fit_languages, identify_languages
from slopekit.llm.mixing import mix_sources
from slopekit.llm.substring import remove_repeated_passages
from slopekit.llm.tables import word_count
from slopekit.llm.tokens import count_tokens
from slopekit.sources.tables import read_table


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a quarter of them is never learned from.

    The held-out quarter has ``crc32(doc_id) % 4 = 2``. Returns ``doc_id,
    held_out, lang_pred, score``.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out), "text", "lang", "doc_id")
    found = identify_languages(docs, "text", model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's tokens and flag those over a 4096-token window.

    The tokenizer ``piece_bpe_32k.model`` is read from the folder that the
    environment variable TOKENIZER_DIR names.
    """
    docs = read_table(spark, folder, "documents")
    counts = count_tokens(docs, "text", "doc_id", os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to one and a half times their words, sources weighed 5, 2, 1 in turn.

    They come in the order in which they are first trained on, those never taken last.
    """
    docs = read_table(spark, folder, "documents").withColumn("size", word_count("text"))
    return mix_sources(docs, "doc_id", "source", "size").orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages that a document with a smaller id has too."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"), "text", "doc_id", length=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Name every document's group of near duplicates by the group's smallest id."""
    return near_duplicates(read_table(spark, folder, "documents"), "text", "doc_id")


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Count every document's personal identifiers and say where they are.

    ``base_sha256`` digests the identifiers known by form, ``spans`` lists
    those found by context too, each as ``kind:start:end``.
    """
    found = find_identifiers(read_table(spark, folder, "documents"), "text", "doc_id")
    names = F.array(*map(F.lit, KINDS))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    counts = [F.size(F.filter("by_form", _of_kind(i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    spans = joined(F.array_sort(F.concat("by_form", "by_context")))
    return found.select("doc_id", *counts, F.sha2(joined(F.col("by_form")), 256).alias("base_sha256"), spans.alias("spans"))


def _of_kind(kind: int) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how similar the passage is."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_benchmark_items(read_table(spark, folder, "documents"), "text", "doc_id", benchmark, "text", "item_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document and a half-rewritten copy, and compare them.

    The copy's second half is the beginning of the next document. Returns both
    fingerprints, and how alike the document's is to the copy's and to the next
    document's.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_fingerprint(docs, "text", "sketch"), "doc_id", "text", ["text", "sketch"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", size.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    docs = with_fingerprint(docs, "edited", "edited_sketch")
    own = F.col("sketch")
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(own).alias("fingerprint"),
        fingerprint_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(own, F.col("edited_sketch")).alias("near_edited"),
        likeness(own, F.col("next_sketch")).alias("near_next"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page, without menus, notices and what its host repeats.

    ``n_outside`` counts the words outside the article, ``n_repeated`` those of
    them in passages that other pages of the host have too.
    """
    found = extract_main_text(read_table(spark, folder, "pages"), "html", "url", keep=["page_id", "url"])
    return found.select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"), "n_outside", "n_repeated"
    )

"""The corpus jobs over a folder of tables, each with its usual parameters.

``documents.parquet`` in the folder has ``doc_id, text, lang, source, n_chars``.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.workspace import new_run_dir
from . import exact_copies, line_chunks, line_frequency, packing, pivotal_mix, private_spans, shard_table, simhash, weak_labels

SHARDS = [f"shard-{i:03d}" for i in range(256)]


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_tokenizer(folder: str | None = None) -> str:
    """Path of the word-level BPE file in the tokenizer folder, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document, and whether it passes the rules on its own text and on boilerplate lines."""
    return line_frequency.judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_chars"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality and verdict of every document."""
    return weak_labels.classify(documents(spark, folder)).select("doc_id", "quality", "kept")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.select("doc_id", simhash.hex_digits(F.col("print")).alias("fingerprint"), "component_id")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Slot and shard of every document, as the written shards hold them."""
    shards = shard_table.write_shards(documents(spark, folder), new_run_dir(spark, "shards"), SHARDS)
    return shards.select("doc_id", "source", "lang", "n_chars", "slot", "shard")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document."""
    return pivotal_mix.taken_words(documents(spark, folder))


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier one has."""
    return line_chunks.remove_repeats(documents(spark, folder)).select("doc_id", "removed_chars", "text")


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = private_spans.find(documents(spark, folder))
    counts = [f"n_{kind}" for kind in private_spans.KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences."""
    return packing.pack_documents(documents(spark, folder), word_tokenizer())


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all equal texts."""
    found = exact_copies.groups(documents(spark, folder))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))

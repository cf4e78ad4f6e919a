"""From raw documents to training sequences: filter, remove repeats, mix the sources and pack.

Each stage takes what the one before kept.  Stages hand over Parquet tables in
the shared checkpoint folder, so a lost executor costs no finished stage.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletsieve.llm import line_chunks, packing, pivotal_mix, simhash, weak_labels
from walletsieve.llm.queries import documents, word_tokenizer
from walletsieve.plans.workspace import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return weak_labels.classify(docs).where("kept").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has; documents of nothing else go."""
    rest = line_chunks.remove_repeats(docs)
    kept = rest.where((F.col("removed_chars") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    return kept.withColumn("n_chars", F.when(F.col("removed_chars") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    return simhash.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for."""
    return pivotal_mix.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all pieces and their places: all that the training sequences are built from."""
    return packing.pack_documents(docs, word_tokenizer(), keep_ids=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", keep_one_of_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "corpus_pipeline")
    return docs

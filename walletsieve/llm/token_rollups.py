"""Token totals by source, language and tokenizer version, kept current by signed changes.

A change is a document's token count with a sign: +1 for a document that came,
-1 for one that went, both for one whose count was revised.  A batch of changes
is summed before it is stored, so the table holds a few rows for each batch and
totals are sums over them; no document is ever counted again.

Each batch is committed as one file under its own name, which appears whole or
not at all.  A batch that is there already is skipped, so replays change nothing.

Defined results: a null text has no tokens but counts as a document; null
sources and languages are groups of their own; a group without documents is left
out of the totals.
"""

import hashlib

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tokens import ids_of

GROUP = ["source", "lang", "tokenizer"]


def tokenizer_version(path: str) -> str:
    """Name of a tokenizer file's exact content."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()[:12]


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, source, lang, tokenizer, n_tokens`` of every document's whole text."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encode = ids_of(tokenizer)
        return pd.Series([len(encode(x or "")) for x in texts], dtype="int64")

    return docs.select("doc_id", "source", "lang", F.lit(tokenizer_version(tokenizer)).alias("tokenizer"), count("text").alias("n_tokens"))


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed changes that turn the counts ``before`` into those ``after``; leave out what is the same in both."""
    signed = [df.select(*GROUP, "n_tokens", F.lit(sign).alias("sign")) for df, sign in ((before, -1), (after, 1)) if df is not None]
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


def commit(table: str, batch: str, signed: DataFrame) -> bool:
    """Add a batch of changes to ``table``; false if the batch was committed before."""
    spark = signed.sparkSession
    try:
        if not spark.read.parquet(f"{table}/batch={batch}").isEmpty():
            return False
    except AnalysisException:
        pass  # neither the batch nor, at first, the table exists
    sums = signed.groupBy(*GROUP).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("n_tokens")).alias("tokens"))
    sums.repartition(1).write.mode("append").parquet(f"{table}/batch={batch}")
    return True


def totals(spark: SparkSession, table: str) -> DataFrame:
    """``source, lang, tokenizer, documents, tokens`` over all committed batches."""
    sums = spark.read.parquet(table).groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where("documents != 0 or tokens != 0")

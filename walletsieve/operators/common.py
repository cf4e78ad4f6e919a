"""Small helpers shared by operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_counts(df: DataFrame, names_and_values, name_col: str, value_col: str, name_type: str) -> DataFrame:
    """Turn one row of counters into ``(name, value)`` rows; other columns are kept."""
    ids = [c for c in df.columns if c not in {str(n) for n, _ in names_and_values} and c not in {v for _, v in names_and_values}]
    pairs = F.array(
        *[F.struct(F.lit(n).cast(name_type).alias(name_col), F.col(v).cast("long").alias(value_col)) for n, v in names_and_values]
    )
    return df.select(*ids, F.inline(pairs))


def checkpoint_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage.

    Iterative operators call this once per round; the checkpoint folder is the
    shared folder the cluster names in ``spark.checkpoint.dir``.
    """
    return df.checkpoint(eager=True)

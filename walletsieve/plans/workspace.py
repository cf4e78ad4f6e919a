"""Where jobs write their tables.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``
(a path every executor and the driver can reach), in a ``walletsieve`` subfolder.
Each job run gets a fresh folder, so no run ever overwrites or deletes the
output of another.  Restartable runs use a stable folder per input and record a
stage as done only after its write has committed (see :class:`Stages`).
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs refuse to run without one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/") + "/walletsieve"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back.

    Cuts the lineage, so a lost executor costs only the work since this table,
    and every later use reads the table instead of computing ``df`` again.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by=None, max_records: int = 0) -> None:
    w = df.write.mode("errorifexists")
    if max_records:
        w = w.option("maxRecordsPerFile", max_records)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header; quotes and line breaks inside values are quoted and escaped."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("quoteAll", False)
        .csv(path)
    )


class Stages:
    """Stage bookkeeping for a restartable run in ``run_dir``.

    A stage writes into a new ``attempt-*`` folder and is recorded as done by a
    marker dataset naming that folder; the marker is written only after the
    stage's write committed.  A restart skips every stage with a marker and
    leaves abandoned attempts untouched.
    """

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.run_dir = run_dir

    def _marker(self, stage: str) -> str:
        return f"{self.run_dir}/{stage}/_done"

    def committed(self, stage: str):
        """Folder of the committed attempt of ``stage``, or None."""
        try:
            rows = self.spark.read.schema("path string").json(self._marker(stage)).collect()
        except AnalysisException:
            return None
        return rows[0].path if rows else None

    def run(self, stage: str, write) -> str:
        """Run ``write(folder)`` unless ``stage`` is already committed; return the committed folder."""
        done = self.committed(stage)
        if done:
            return done
        folder = f"{self.run_dir}/{stage}/attempt-{uuid.uuid4().hex}"
        write(folder)
        # appending also works beside the remains of a marker that was never finished
        self.spark.createDataFrame([(folder,)], "path string").coalesce(1).write.mode("append").json(
            self._marker(stage)
        )
        return folder

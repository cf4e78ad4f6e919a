"""The whole screening in one restartable run.

Stages, each written under ``run_dir`` and recorded as done only after its
write has committed:

1. ``history``   - the clean history table, partitioned by source and chain;
2. ``profile``   - the per-wallet profile, built from the written history;
3. ``shortlist`` - the shortlist table and its CSV file with a header;
4. ``report``    - wallets found and kept per tool.

A rerun with the same ``run_dir`` skips every committed stage and continues
with the first one that is not; inputs are only read.
"""

from pyspark.sql import DataFrame, SparkSession

from ..operators import attribution, screening
from ..sources.tables import Inputs
from . import jobs, workspace


def screening_run(spark: SparkSession, folder: str, run_dir: str) -> DataFrame:
    """Run or resume the screening of the tables in ``folder``; return the shortlist."""
    t = Inputs(spark, folder)
    stages = workspace.Stages(spark, run_dir)

    hist_dir = stages.run("history", lambda out: jobs.write_history(spark, t.history_items, out))
    items = spark.read.parquet(f"{hist_dir}/history")

    def write_profile(out):
        profile = screening.wallet_profile(items, t.blacklist, t.snapshot, t.balances, t.wallet_labels)
        workspace.write_parquet(profile, f"{out}/profile")

    profile_dir = stages.run("profile", write_profile)
    profile = spark.read.parquet(f"{profile_dir}/profile")

    short_dir = stages.run("shortlist", lambda out: jobs.write_shortlist(spark, screening.shortlist(profile), out))
    short = spark.read.parquet(f"{short_dir}/shortlist")

    def write_report(out):
        workspace.write_parquet(attribution.software_report(items, t.software_registry, short), f"{out}/report")

    stages.run("report", write_report)
    return short.select(*screening.SHORTLIST_COLUMNS)


def screening_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """One fresh run over ``folder`` (resume by calling :func:`screening_run` with its folder)."""
    return screening_run(spark, folder, workspace.new_run_dir(spark, "screening_run"))

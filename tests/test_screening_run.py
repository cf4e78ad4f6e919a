"""The staged run equals the separate jobs, and a restart skips committed stages."""

import os

from walletsieve.operators import attribution, screening
from walletsieve.plans import workspace
from walletsieve.plans.screening_run import screening_run

from .compare import assert_same
from .conftest import data_dir


def test_run_and_resume(spark, scratch):
    folder = data_dir("sf0.01")
    run_dir = os.path.join(scratch, "run")
    first = screening_run(spark, folder, run_dir)
    assert_same(first, folder, screening.REPORTED_WALLETS_SQL)
    stages = workspace.Stages(spark, run_dir)
    done = {s: stages.committed(s) for s in ("history", "profile", "shortlist", "report")}
    assert all(done.values())
    again = screening_run(spark, folder, run_dir)
    assert {s: stages.committed(s) for s in done} == done
    assert_same(again, folder, screening.REPORTED_WALLETS_SQL)
    report = spark.read.parquet(f"{done['report']}/report")
    assert_same(report, folder, attribution.SOFTWARE_REPORT_SQL)
    csv = spark.read.option("header", True).csv(f"{done['shortlist']}/shortlist_csv")
    assert csv.count() == first.count()

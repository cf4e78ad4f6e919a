"""Plan shape of the main jobs: JVM-only expressions, no pair-producing joins, pruned scans."""

import pytest

from walletsieve.operators import history, screening
from walletsieve.plans import followup
from walletsieve.sources.tables import Inputs

from .conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("which", ["candidates", "profile"])
def test_plans_stay_in_the_jvm(spark, which):
    t = Inputs(spark, data_dir("sf0.01"))
    items = history.clean_items(t.history_items)
    if which == "candidates":
        df = screening.candidate_wallets(items, t.blacklist, t.snapshot)
    else:
        df = screening.wallet_profile(items, t.blacklist, t.snapshot, t.balances, t.wallet_labels)
    plan = _plan(df)
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan
    assert "struct<sender_wallet:string>" in plan


def test_shortlist_changes_decodes_the_history_once(spark):
    plan = followup.shortlist_changes(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert "from_json(" not in plan


def test_rows_are_dealt_over_tasks_before_they_are_decoded(spark):
    raw = Inputs(spark, data_dir("sf0.001")).history_items
    plan = history.clean_items(raw)._jdf.queryExecution().optimizedPlan().toString()
    # inputs stand below what reads them
    assert 0 <= plan.index("from_json(") < plan.index("RepartitionByExpression")
    assert plan.count("RepartitionByExpression") == 1

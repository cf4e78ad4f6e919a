"""Every query with a reference SQL statement returns the same rows as DuckDB does."""

import pytest

from walletsieve.operators import attribution, evidence, followup, history, ingest, reports, rules, screening
from walletsieve.plans import followup as followup_jobs
from walletsieve.plans import jobs

from .compare import assert_same
from .conftest import data_dir

CASES = {
    "history_load": (jobs.history_load, history.HISTORY_LOAD_SQL),
    "blacklist_load": (jobs.blacklist_load, screening.BLACKLIST_LOAD_SQL),
    "snapshot_load": (jobs.snapshot_load, screening.SNAPSHOT_LOAD_SQL),
    "balance_latest": (jobs.balance_latest, screening.BALANCE_LATEST_SQL),
    "label_latest": (jobs.label_latest, screening.LABEL_LATEST_SQL),
    "candidate_wallets": (jobs.candidate_wallets, screening.CANDIDATE_WALLETS_SQL),
    "wallet_profile": (jobs.wallet_profile, screening.WALLET_PROFILE_SQL),
    "reported_wallets": (jobs.reported_wallets, screening.REPORTED_WALLETS_SQL),
    "profile_cutoffs": (jobs.profile_cutoffs, screening.PROFILE_CUTOFFS_SQL),
    "merged_shortlist": (jobs.merged_shortlist, screening.MERGED_SHORTLIST_SQL),
    "matching_wallets": (jobs.matching_wallets, rules.MATCHING_WALLETS_SQL),
    "rule_impact": (jobs.rule_impact, rules.RULE_IMPACT_SQL),
    "action_threshold_sweep": (jobs.action_threshold_sweep, rules.ACTION_THRESHOLD_SWEEP_SQL),
    "threshold_sweep": (jobs.threshold_sweep, rules.THRESHOLD_SWEEP_SQL),
    "wallet_software": (jobs.wallet_software, attribution.WALLET_SOFTWARE_SQL),
    "software_report": (jobs.software_report, attribution.SOFTWARE_REPORT_SQL),
    "drop_reasons": (jobs.drop_reasons, attribution.DROP_REASONS_SQL),
    "dedicated_share": (jobs.dedicated_share, attribution.DEDICATED_SHARE_SQL),
    "source_overlap": (jobs.source_overlap, attribution.SOURCE_OVERLAP_SQL),
    "registry_coverage": (jobs.registry_coverage, attribution.REGISTRY_COVERAGE_SQL),
    "referral_scan": (jobs.referral_scan, attribution.REFERRAL_SCAN_SQL),
    "chain_activity": (jobs.chain_activity, reports.CHAIN_ACTIVITY_SQL),
    "daily_activity": (jobs.daily_activity, reports.DAILY_ACTIVITY_SQL),
    "wallet_timeline": (jobs.wallet_timeline, reports.WALLET_TIMELINE_SQL),
    "self_referrals": (jobs.self_referrals, reports.SELF_REFERRALS_SQL),
    "value_coverage": (jobs.value_coverage, reports.VALUE_COVERAGE_SQL),
    "action_catalog": (jobs.action_catalog, reports.ACTION_CATALOG_SQL),
    "action_origins": (jobs.action_origins, reports.ACTION_ORIGINS_SQL),
    "interaction_distribution": (jobs.interaction_distribution, reports.INTERACTION_DISTRIBUTION_SQL),
    "top_wallets": (jobs.top_wallets, reports.TOP_WALLETS_SQL),
    "balance_summary": (jobs.balance_summary, reports.BALANCE_SUMMARY_SQL),
    "value_summary": (jobs.value_summary, reports.VALUE_SUMMARY_SQL),
    "project_evidence": (jobs.project_evidence, reports.PROJECT_EVIDENCE_SQL),
    "optional_action_effect": (jobs.optional_action_effect, reports.OPTIONAL_ACTION_EFFECT_SQL),
    "snapshot_activity": (jobs.snapshot_activity, reports.SNAPSHOT_ACTIVITY_SQL),
    "address_quality": (jobs.address_quality, reports.ADDRESS_QUALITY_SQL),
    "fetch_audit": (jobs.fetch_audit, ingest.FETCH_AUDIT_SQL),
    "history_resume_plan": (jobs.history_resume_plan, ingest.HISTORY_RESUME_PLAN_SQL),
    "history_quality": (jobs.history_quality, ingest.HISTORY_QUALITY_SQL),
    "ruled_shortlist": (followup_jobs.ruled_shortlist, followup.RULED_SHORTLIST_SQL),
    "shortlist_changes": (followup_jobs.shortlist_changes, followup.SHORTLIST_CHANGES_SQL),
    "script_twins": (followup_jobs.script_twins, followup.SCRIPT_TWINS_SQL),
    "protocol_traffic_share": (followup_jobs.protocol_traffic_share, followup.PROTOCOL_TRAFFIC_SHARE_SQL),
    "investigation_report": (followup_jobs.investigation_report, followup.INVESTIGATION_REPORT_SQL),
    "blacklist_backtest": (followup_jobs.blacklist_backtest, evidence.BLACKLIST_BACKTEST_SQL),
    "evidence_timeline": (followup_jobs.evidence_timeline, evidence.EVIDENCE_TIMELINE_SQL),
    "operator_report": (followup_jobs.operator_report, evidence.OPERATOR_REPORT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    path = data_dir(folder)
    assert_same(job(spark, path), path, sql)

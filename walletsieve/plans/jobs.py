"""Jobs over one folder of input tables.

Each job takes ``(spark, folder)``, reads the tables it needs with declared
schemas, runs the operators as one lazy plan and returns the result.  Jobs whose
output is a table of record (history, profile, shortlist, report, ...) write it
under the shared workspace first and return the written table read back, so the
caller's actions do not recompute the plan.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attribution, graph, history, ingest, reports, rules, screening, sketches
from ..sources.tables import Inputs
from . import workspace

# Rows per written history or export file.
ROWS_PER_FILE = 10_000


def _items(t: Inputs) -> DataFrame:
    return history.clean_items(t.history_items)


def _stored_items(t: Inputs, with_recipient: bool = False) -> DataFrame:
    """The items written once, for jobs that use them more than once: decoding is most of the work."""
    return workspace.stored(history.clean_items(t.history_items, with_recipient), "items")


def _profile(t: Inputs, items: DataFrame | None = None) -> DataFrame:
    return screening.wallet_profile(_items(t) if items is None else items, t.blacklist, t.snapshot, t.balances, t.wallet_labels)


def _shortlist(t: Inputs, include_optional: bool = True, items: DataFrame | None = None) -> DataFrame:
    return screening.shortlist(_profile(t, items), include_optional)


def _read_back(spark: SparkSession, path: str, columns) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


# ---------------------------------------------------------------- loading


def write_history(spark: SparkSession, raw: DataFrame, folder: str) -> str:
    """Write the clean history (partitioned by source and chain) and the unreadable rows."""
    items = history.clean_items(raw)
    table = f"{folder}/history"
    # rows of one (source, chain) go together, and adaptive execution splits a large stream by volume
    laid_out = items.hint("rebalance", "source", "chain_id")
    workspace.write_parquet(laid_out, table, partition_by=["source", "chain_id"], max_records=ROWS_PER_FILE * 10)
    workspace.write_parquet(history.unreadable_items(raw), f"{folder}/unreadable_tx")
    return table


def history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean, de-duplicated history table with decoded sender and action."""
    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "history_load")
    table = write_history(spark, t.history_items, out)
    return _read_back(spark, table, history.HISTORY_COLUMNS)


def blacklist_load(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "blacklist_load")
    workspace.write_parquet(ingest.blacklist_rejects(t.blacklist), f"{out}/rejects")
    workspace.write_parquet(ingest.blacklist_table(t.blacklist), f"{out}/blacklist")
    return _read_back(spark, f"{out}/blacklist", ["wallet", "lists", "listings"])


def snapshot_load(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "snapshot_load")
    workspace.write_parquet(ingest.snapshot_rejects(t.snapshot), f"{out}/rejects")
    workspace.write_parquet(ingest.snapshot_table(t.snapshot), f"{out}/snapshot", partition_by=["source_chain"])
    return _read_back(spark, f"{out}/snapshot", ingest.SNAPSHOT_COLUMNS)


def balance_latest(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators.upserts import upsert_balances

    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "balance_latest")
    table = upsert_balances(spark, t.balances, f"{out}/balances")
    return _read_back(spark, table, ["wallet", "balance_usd", "scraped_at", "scrapes"])


def label_latest(spark: SparkSession, folder: str) -> DataFrame:
    return screening.latest_labels(Inputs(spark, folder).wallet_labels)


# ---------------------------------------------------------------- screening


def candidate_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Unlisted senders active in the snapshot; written as the wallets table."""
    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "candidate_wallets")
    df = screening.candidate_wallets(_items(t), t.blacklist, t.snapshot)
    workspace.write_parquet(df, f"{out}/wallets")
    return _read_back(spark, f"{out}/wallets", ["wallet", "actions", "transactions"])


def wallet_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "wallet_profile")
    workspace.write_parquet(_profile(t), f"{out}/profile")
    return _read_back(spark, f"{out}/profile", screening.PROFILE_COLUMNS)


def write_shortlist(spark: SparkSession, short: DataFrame, folder: str) -> str:
    """Write the shortlist table and its CSV file (actions joined by ', ')."""
    table = f"{folder}/shortlist"
    workspace.write_parquet(short.select(*screening.SHORTLIST_COLUMNS), table)
    back = spark.read.parquet(table)
    workspace.write_csv(back.withColumn("actions", F.array_join("actions", ", ")), f"{folder}/shortlist_csv")
    return table


def reported_wallets(spark: SparkSession, folder: str, include_optional: bool = True) -> DataFrame:
    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "reported_wallets")
    table = write_shortlist(spark, _shortlist(t, include_optional), out)
    return _read_back(spark, table, screening.SHORTLIST_COLUMNS)


def matching_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Wallets meeting a per-action rule; written as CSV with a header."""
    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "matching_wallets")
    rule_sheet = t.action_rules.select("rule_no", "action", "min_interactions")
    df = rules.matching_wallets(_profile(t), rule_sheet)
    workspace.write_parquet(df, f"{out}/matching")
    workspace.write_csv(spark.read.parquet(f"{out}/matching"), f"{out}/matching_csv")
    return _read_back(spark, f"{out}/matching", ["wallet"])


def profile_cutoffs(spark: SparkSession, folder: str, min_balance=None, max_balance=1000, min_interactions=2) -> DataFrame:
    return screening.profile_cutoffs(_shortlist(Inputs(spark, folder)), min_balance, max_balance, min_interactions)


def merged_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """Per-source shortlists merged into one list of reported addresses."""
    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "merged_shortlist")
    per_source = screening.source_shortlists(_items(t), t.blacklist, t.snapshot, t.balances, t.wallet_labels)
    workspace.write_parquet(screening.merged_shortlist(per_source), f"{out}/reported")
    back = spark.read.parquet(f"{out}/reported")
    workspace.write_csv(back.withColumn("sources", F.array_join("sources", ", ")), f"{out}/reported_csv")
    return back.select("wallet", "sources")


# ---------------------------------------------------------------- rules


def rule_impact(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return rules.rule_impact(_profile(t), t.action_rules)


def action_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return rules.action_threshold_sweep(screening.wallet_actions(_items(t)))


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return rules.threshold_sweep(_shortlist(Inputs(spark, folder)))


# ---------------------------------------------------------------- attribution


def wallet_software(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return attribution.wallet_software(_items(t), t.software_registry)


def software_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "software_report")
    items = _stored_items(t)
    df = attribution.software_report(items, t.software_registry, _shortlist(t, items=items))
    workspace.write_parquet(df, f"{out}/report")
    return _read_back(spark, f"{out}/report", ["software_id", "software", "found", "kept"])


def drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    items = _stored_items(t)
    return attribution.drop_reasons(items, t.software_registry, _profile(t, items))


def dedicated_share(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    items = _stored_items(t)
    return attribution.dedicated_share(items, t.software_registry, _shortlist(t, items=items))


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return attribution.source_overlap(_stored_items(t), t.software_registry)


def registry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return attribution.registry_coverage(t.software_registry, t.fetch_log, _items(t))


def referral_scan(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return attribution.referral_scan(t.code_files, t.software_registry)


# ---------------------------------------------------------------- reports


def chain_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.chain_activity(_items(Inputs(spark, folder)))


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_activity(_items(Inputs(spark, folder)))


def wallet_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wallet_timeline(_items(Inputs(spark, folder)))


def self_referrals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.self_referrals(_items(Inputs(spark, folder)))


def value_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.value_coverage(_items(Inputs(spark, folder)))


def action_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return reports.action_catalog(_items(Inputs(spark, folder)))


def action_origins(spark: SparkSession, folder: str, actions=("0", "blank")) -> DataFrame:
    t = Inputs(spark, folder)
    return reports.action_origins(_items(t), attribution.software_by_source(t.software_registry), actions)


def interaction_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.interaction_distribution(screening.wallet_actions(_items(Inputs(spark, folder))))


def top_wallets(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_wallets(screening.wallet_actions(_items(Inputs(spark, folder))))


def balance_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.balance_summary(_shortlist(Inputs(spark, folder)))


def value_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    items = _stored_items(t)
    return reports.value_summary(items, _shortlist(t, items=items))


def project_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return reports.project_evidence(_shortlist(Inputs(spark, folder)))


def optional_action_effect(spark: SparkSession, folder: str) -> DataFrame:
    return reports.optional_action_effect(_shortlist(Inputs(spark, folder)))


def snapshot_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.snapshot_activity(Inputs(spark, folder).snapshot)


def review_sample(spark: SparkSession, folder: str, per_stratum: int = 5, seed: int = 7) -> DataFrame:
    return reports.review_sample(_shortlist(Inputs(spark, folder)), per_stratum, seed)


def address_quality(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)

    def v(df, c):
        return df.select(F.col(c).alias("value"))

    columns = [
        ("history_items", "source", v(t.history_items, "source")),
        ("history_items", "tx.from_addr", reports.tx_sender_values(t.history_items)),
        ("blacklist", "wallet", v(t.blacklist, "wallet")),
        ("snapshot", "sender_wallet", v(t.snapshot, "sender_wallet")),
        ("balances", "wallet", v(t.balances, "wallet")),
        ("wallet_labels", "wallet", v(t.wallet_labels, "wallet")),
        ("software_registry", "source", v(t.software_registry, "source")),
    ]
    return reports.address_quality(columns)


# ---------------------------------------------------------------- download checks


def fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return ingest.fetch_audit(t.fetch_log, t.history_items)


def history_resume_plan(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return ingest.resume_plan(t.fetch_log, t.history_items)


def history_quality(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.history_quality(Inputs(spark, folder).history_items)


# ---------------------------------------------------------------- transfer graph


def _links(t: Inputs) -> DataFrame:
    return graph.transfer_links(history.clean_items(t.history_items, with_recipient=True))


def wallet_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return graph.connected_components(_links(Inputs(spark, folder)))


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    items = _stored_items(t, with_recipient=True)
    clusters = graph.connected_components(graph.transfer_links(items))
    senders = history.wallet_items(items).select("wallet").distinct()
    candidates = screening.candidate_wallets(items, t.blacklist, t.snapshot).select("wallet")
    listed = screening.blacklisted_wallets(t.blacklist)
    return graph.cluster_summary(clusters, senders, candidates, listed)


def cluster_blacklist_spread(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    items = _stored_items(t, with_recipient=True)
    clusters = graph.connected_components(graph.transfer_links(items))
    candidates = screening.candidate_wallets(items, t.blacklist, t.snapshot).select("wallet")
    return graph.blacklist_spread(clusters, candidates, screening.blacklisted_wallets(t.blacklist))


def recipient_rank(spark: SparkSession, folder: str) -> DataFrame:
    # the ranking needs the links several times
    return graph.pagerank(workspace.stored(_links(Inputs(spark, folder)), "recipient_rank"))


# ---------------------------------------------------------------- sketches


def approx_distinct_wallets(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_wallets(_items(Inputs(spark, folder)))


def approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_balance_quantiles(_shortlist(Inputs(spark, folder)))


def approx_heavy_senders(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_senders(_items(Inputs(spark, folder)))


def approx_software_overlap(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return sketches.approx_overlap(attribution.attributed_wallets(_items(t), t.software_registry))


# ---------------------------------------------------------------- files and incremental loads


def history_parts_export(spark: SparkSession, folder: str, rows: int = ROWS_PER_FILE) -> DataFrame:
    """Write the raw history as headed CSV parts per source and chain; return them read back."""
    from ..sources import csv_parts

    out = workspace.new_run_dir(spark, "history_parts_export")
    csv_parts.write_parts(Inputs(spark, folder).history_items, f"{out}/parts", rows)
    return csv_parts.read_written_parts(spark, f"{out}/parts")


def history_parts_import(spark: SparkSession, parts_folder: str) -> DataFrame:
    """Read a folder of history CSV parts whose headers differ, aligned by column name."""
    from ..sources import csv_parts

    return csv_parts.read_parts(spark, parts_folder)


def history_flatten(spark: SparkSession, pages_folder: str) -> DataFrame:
    """One row per item of the history pages stored as JSON lines in ``pages_folder``."""
    from ..sources import pages

    return pages.flatten(pages.read_pages(spark, pages_folder))


# Rows fetched before this instant form the first table; later ones arrive as daily batches.
UPSERT_CUTOFF = "2024-05-12 00:00:00"


def merge_history(spark: SparkSession, raw: DataFrame, path: str, cutoff: str = UPSERT_CUTOFF) -> DataFrame:
    """Build the clean history from rows fetched before ``cutoff``, then merge later rows day by day.

    Each batch is decoded and de-duplicated like the full load and only items
    whose key is new are inserted, in fetch order, so the earliest copy of every
    item is the one kept.  Returns the merged table.
    """
    from ..operators.upserts import ItemTable

    # compared with constants, so that each batch reads only the row groups of its time range
    at = lambda micros: F.timestamp_micros(F.lit(micros))
    fetched, day = F.col("fetched_at"), 86_400_000_000
    cut_at = datetime.datetime.fromisoformat(cutoff).replace(tzinfo=datetime.timezone.utc)
    cut = int(cut_at.timestamp()) * 1_000_000
    table = ItemTable(spark, path)
    table.merge(history.clean_items(raw.where(fetched < at(cut))), "initial", history.ITEM_KEY)
    later = raw.where(fetched >= at(cut))
    days = later.select(F.floor(F.unix_micros("fetched_at") / F.lit(day)).cast("long").alias("day")).distinct().orderBy("day").collect()
    for (d,) in days:
        batch = later.where((fetched >= at(d * day)) & (fetched < at((d + 1) * day)))
        table.merge(history.clean_items(batch), f"day{d}", history.ITEM_KEY)
    return table.read().select(*history.HISTORY_COLUMNS)


def history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    out = workspace.new_run_dir(spark, "history_upsert")
    return merge_history(spark, Inputs(spark, folder).history_items, f"{out}/history")


# ---------------------------------------------------------------- streams


def history_stream_load(spark: SparkSession, folder: str) -> DataFrame:
    from ..streaming.history_stream import run_history_stream

    out = workspace.new_run_dir(spark, "history_stream")
    return run_history_stream(spark, folder, out).history_table()


def stream_wallet_counts(spark: SparkSession, folder: str) -> DataFrame:
    from ..streaming.history_stream import run_history_stream

    out = workspace.new_run_dir(spark, "history_stream_wallets")
    return run_history_stream(spark, folder, out, wallet_counts=True).wallet_counts()


def stream_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    from ..streaming.history_stream import run_history_stream

    out = workspace.new_run_dir(spark, "history_stream_daily")
    return run_history_stream(spark, folder, out, daily=True).daily_activity()


def snapshot_stream_counts(spark: SparkSession, folder: str) -> DataFrame:
    from ..streaming.snapshot_stream import run_snapshot_counts

    out = workspace.new_run_dir(spark, "snapshot_stream")
    return run_snapshot_counts(spark, folder, out)


# ---------------------------------------------------------------- models


def wallet_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import learning

    t = Inputs(spark, folder)
    return learning.risk_scores(_profile(t), t.wallet_funding)


def action_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import learning

    t = Inputs(spark, folder)
    return learning.classify_actions(_items(t), t.action_review, t.action_types)

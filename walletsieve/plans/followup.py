"""Jobs that follow a screening; like the other jobs they take ``(spark, folder)`` and write what is handed on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import evidence, followup, graph, history, rules, screening
from ..sources import sheets
from ..sources.tables import SCHEMAS, Inputs
from . import workspace

#: Rows fetched before this instant, and the first blacklist round, gave the published shortlist.
PUBLISHED = "2024-05-12 00:00:00+00:00"
FIRST_ROUND = "round_1"


def _written_profile(t: Inputs, items: DataFrame, out: str) -> DataFrame:
    profile = screening.wallet_profile(items, t.blacklist, t.snapshot, t.balances, t.wallet_labels)
    workspace.write_parquet(profile, f"{out}/profile")
    return t.spark.read.parquet(f"{out}/profile")


def _profile(t: Inputs) -> DataFrame:
    return screening.wallet_profile(history.clean_items(t.history_items), t.blacklist, t.snapshot, t.balances, t.wallet_labels)


def ruled_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    """The shortlist under the threshold rules; also written as a file with a header."""
    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "ruled_shortlist")
    workspace.write_parquet(followup.ruled_shortlist(screening.shortlist(_profile(t)), t.action_rules), f"{out}/wallets")
    ruled = spark.read.parquet(f"{out}/wallets")
    joined = {c: F.array_join(c, sheets.SEPARATOR) for c in ("actions", "met_actions")}
    workspace.write_csv(ruled.withColumns(joined), f"{out}/wallets_csv")
    return ruled


def shortlist_changes(spark: SparkSession, folder: str, published: str = PUBLISHED, first_round: str = FIRST_ROUND) -> DataFrame:
    """What a later download and blacklist round changed in the published shortlist."""
    t = Inputs(spark, folder)
    # both lists come from the same decoded rows
    decoded = workspace.stored(history.decode_items(t.history_items).drop("tx"), "shortlist_changes")

    def listed(rows: DataFrame, blacklist: DataFrame) -> DataFrame:
        items = history.first_copies(rows)
        return screening.shortlist(screening.wallet_profile(items, blacklist, t.snapshot, t.balances, t.wallet_labels))

    before = listed(
        decoded.where(F.col("fetched_at") < F.lit(published).cast("timestamp")),
        t.blacklist.where(F.col("list_name") == first_round),
    )
    return followup.shortlist_changes(before, listed(decoded, t.blacklist))


def script_twins(spark: SparkSession, folder: str) -> DataFrame:
    return followup.script_twins(history.clean_items(Inputs(spark, folder).history_items))


def protocol_traffic_share(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    return followup.protocol_traffic_share(t.snapshot, screening.shortlist(_profile(t)))


def investigation_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole report: the reported addresses file, the full data table and the rows per tool."""
    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "investigation_report")
    items = workspace.stored(history.clean_items(t.history_items), "investigation_report")
    profile = _written_profile(t, items, out)
    reported = screening.merged_shortlist(screening.kept_sources(items, profile))
    workspace.write_csv(reported.withColumn("sources", F.array_join("sources", sheets.SEPARATOR)), f"{out}/reported_addresses")
    report = followup.investigation_report(items, t.software_registry, screening.shortlist(profile), t.code_files)
    workspace.write_parquet(report, f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def blacklist_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the wallets that the protocol listed itself the screening would have found."""
    t = Inputs(spark, folder)
    per_wallet = screening.wallet_actions(history.clean_items(t.history_items))
    return evidence.blacklist_backtest(per_wallet, t.blacklist, t.snapshot)


def evidence_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """The events of each reported wallet, written with a wallet's rows together and in time order."""
    t = Inputs(spark, folder)
    items = workspace.stored(history.clean_items(t.history_items), "evidence_timeline")
    profile = screening.wallet_profile(items, t.blacklist, t.snapshot, t.balances, t.wallet_labels)
    events = evidence.evidence_timeline(screening.shortlist(profile), items, t.snapshot, t.wallet_funding)
    order = ["wallet", "step", "kind"]
    return workspace.stored(events.repartitionByRange(*order).sortWithinPartitions(*order), "evidence_timeline")


def operator_report(spark: SparkSession, folder: str) -> DataFrame:
    """The operators behind the shortlist; the table of their addresses is written beside the report."""
    t = Inputs(spark, folder)
    out = workspace.new_run_dir(spark, "operator_report")
    items = workspace.stored(history.clean_items(t.history_items, with_recipient=True), "operator_report")
    short = screening.shortlist(_written_profile(t, items, out))
    workspace.write_parquet(evidence.operator_members(graph.transfer_links(items), t.wallet_funding, short), f"{out}/members")
    workspace.write_parquet(evidence.operator_report(spark.read.parquet(f"{out}/members"), short, items, t.blacklist), f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def filter_sheets(full_data: DataFrame, profile_columns: dict[str, str], action_filter: DataFrame, rule_columns: dict[str, str]) -> DataFrame:
    """The profile of a handed-over sheet, marked where the rules of another admit the wallet.

    The matching wallets are also written as a file with a header.
    """
    profile = sheets.bind(full_data, profile_columns, sheets.PROFILE_ROLES)
    rule_sheet = sheets.bind(action_filter, rule_columns, sheets.RULE_ROLES)
    matching = workspace.stored(rules.matching_wallets(profile, rule_sheet), "filter_sheets")
    workspace.write_csv(matching, workspace.new_run_dir(full_data.sparkSession, "filter_sheets"))
    marked = profile.join(matching.withColumn("matches", F.lit(True)), "wallet", "left")
    return marked.select(*sheets.PROFILE_ROLES, F.coalesce("matches", F.lit(False)).alias("matches"))


def compact_history(spark: SparkSession, parts: str, target: str) -> DataFrame:
    """Merge all history files under ``parts`` into one dataset at the new path ``target``; no row changes.

    Files are sized by volume: adaptive execution joins small parts and splits
    large ones towards ``spark.sql.adaptive.advisoryPartitionSizeInBytes``.
    """
    if f"{target.rstrip('/')}/".startswith(f"{parts.rstrip('/')}/"):
        raise ValueError("the target lies among the parts, and the next run would read it as input")
    schema = SCHEMAS["history_items"]
    rows = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(parts)
    workspace.write_parquet(rows.hint("rebalance"), target)
    return spark.read.schema(schema).parquet(target)

"""Sheets bound by column name, and merging of history parts."""

import datetime
import os

import pytest

from walletsieve.plans import followup
from walletsieve.sources import sheets
from walletsieve.sources.tables import SCHEMAS

from .compare import rows_of

# made-up sheets: columns in another order, one too many, and names of their own
COLUMNS = {"wallet": "Address", "actions": "Did", "interactions": "N", "projects": "Where", "transactions": "Tx", "balance": "USD", "label": "Who", "blacklist": "Listed"}
RULES = {"rule_no": "#", "action": "What", "min_interactions": "At least"}


def _sheet(spark, names, rows):
    return spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))


def test_cells_come_back_typed_and_rules_mark_wallets(spark):
    names = ["Extra", "N", "Address", "Did", "Where", "Tx", "USD", "Who", "Listed"]
    data = _sheet(spark, names, [
        ("x", "3", "0xa", "mint, NA", None, "1", "12.50", "nan", "none"),
        ("x", "1", "0xb", "mint,  swap", "", "0", "", "", "listed"),
        ("x", "9", "0xc", None, "0", "2", None, None, "none"),
    ])
    rules = _sheet(spark, ["At least", "What", "#"], [("2.0", "mint", "1"), (None, "NA", "2")])
    got = {r.wallet: r for r in followup.filter_sheets(data, COLUMNS, rules, RULES).collect()}
    assert got["0xa"].actions == ["mint", "NA"] and got["0xa"].label == "nan" and str(got["0xa"].balance) == "12.50"
    assert got["0xb"].actions == ["mint", " swap"] and got["0xb"].balance is None and got["0xb"].label is None
    assert got["0xc"].actions == [] and got["0xc"].projects == ["0"]
    assert {w for w, r in got.items() if r.matches} == {"0xa"}


def test_missing_column_is_named(spark):
    with pytest.raises(ValueError, match="At least"):
        sheets.bind(_sheet(spark, ["What", "#"], [("mint", "1")]), RULES, sheets.RULE_ROLES)


def test_parts_merge_into_fewer_files_without_a_change(spark, scratch):
    at = datetime.datetime(2024, 5, 1, 12, 0, 0, 123456)
    rows = [(f"0x{i % 7}", None if i % 3 else "", "eth", 0.1 * i, None, "p", "a\nb ", float("nan"), i % 7, at) for i in range(40)]
    raw = spark.createDataFrame(rows, SCHEMAS["history_items"])
    raw.repartition(20).write.parquet(f"{scratch}/parts/day=1")
    merged = followup.compact_history(spark, f"{scratch}/parts", f"{scratch}/merged")
    files = [f for f in os.listdir(f"{scratch}/merged") if f.endswith(".parquet")]
    assert len(files) < 20
    again = followup.compact_history(spark, f"{scratch}/merged", f"{scratch}/again")
    assert rows_of(merged.collect()) == rows_of(again.collect()) == rows_of(raw.collect())
    with pytest.raises(ValueError):
        followup.compact_history(spark, f"{scratch}/parts", f"{scratch}/parts/merged")

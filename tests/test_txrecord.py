"""Decoding of transaction text against Python's own json and ast readers."""

import ast
import json

from pyspark.sql import functions as F

from walletsieve.functions import txrecord
from walletsieve.operators import history

# Made-up transaction records for the test, including cut-off and odd ones.
SAMPLES = [
    "{'from_addr': '0x" + "ab" * 20 + "', 'name': 'mint', 'params': [], 'ok': True, 'x': None}",
    '{"from_addr": "0x' + "CD" * 20 + '", "name": null, "params": ["0x' + "11" * 20 + '", 0]}',
    "{'from_addr': ' 0x" + "ef" * 20 + " ', 'name': 'None, True', 'flag': False}",
    "{'name': 'it\\'s', 'from_addr': ''}",
    "{'eth_gas_fee': 1e-05, 'from_addr': '0x1",
    "{'from_addr': '0x" + "ab" * 20 + "'} trailing",
    "",
    "{}",
    "{'name': 0}",
    "{'name': ''}",
    "{'name': 'a'} {'name': 'b'}",
    "{'name': 'a'}}",
    "{'name': 'a'}, {'name': 'b'}",
    "{'name': 'a', 'params': {'k': [1, 2]}}",
    "{'name': 'a', 'params': 'text'}",
    "{'name': 'a'}\n",
    "{'name': 'a\\x1bb', 'x': None}",
    "{'name': 'a', 'params': ('x', 1,), 'y': (),}",
    "{'name': 'a, )', 'params': [1, 2, ], }",
    "{'gas': .5, 'fee': 5., 'n': 1_000, 'e': 1.e-5, 'name': '.5 1_000 (x,)'}",
    "{'name': 'tab\there'}",
    '{"name": "tab\there", "x": None}',
    "{'name': 'smile \\U0001F600 \\U0001f601 \\U0001F600', 'x': None}",
    "{'name': 'kept \\\\U0001F600 and \\U00000041'}",
    "{'name': 'a', 'x': [,]}",
    "{'name': 'a',, 'x': 1}",
    "{'name': f(1)}",
    None,
]


def _python(tx):
    if tx is None:
        return True, None, None
    try:
        obj = json.loads(tx)
    except ValueError:
        try:
            obj = ast.literal_eval(tx)
        except (ValueError, SyntaxError):
            return False, None, None
    if not isinstance(obj, dict):
        return False, None, None
    name = obj.get("name")
    return True, obj.get("from_addr"), None if name is None else str(name)


def test_decode_matches_python(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "tx string")
    d = txrecord.decode(F.col("tx"))
    rows = df.select("tx", d["ok"].alias("ok"), d["from_addr"].alias("fa"), d["name"].alias("nm")).collect()
    for r in rows:
        ok, fa, nm = _python(r.tx)
        assert r.ok == ok, r.tx
        if ok and r.tx is not None:
            assert r.fa == fa, r.tx
            assert r.nm == nm, r.tx


def test_wallet_and_action_rules(spark):
    df = spark.createDataFrame([(s,) for s in SAMPLES], "tx string")
    d = txrecord.decode(F.col("tx"))
    out = df.select(txrecord.wallet_of(d).alias("w"), txrecord.action_of(F.col("tx"), d).alias("a")).collect()
    assert out[0].w == "0x" + "ab" * 20 and out[0].a == "mint"
    assert out[1].w == "0x" + "cd" * 20 and out[1].a == "blank"
    assert out[2].w == "0x" + "ef" * 20 and out[2].a == "None, True"
    assert out[3].w is None and out[3].a == "it's"
    assert out[4].w is None and out[4].a is None
    assert out[8].a == "0" and out[9].a == "blank"
    assert out[10].w is None and out[10].a is None


def test_each_text_is_read_once(spark):
    raw = spark.createDataFrame([(s, "a") for s in SAMPLES], "tx string, source string")
    plan = history.decode_items(raw)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1


# Made-up records on the border of what is read without the JSON reader.
BORDER = [
    "{'name': 'a', 'name': 'b'}",
    "{'name': 'x', 'name': None}",
    "{'name': 'a\"b'}",
    "{'name': 'a\tb', 'params': ['a\tb', 'c']}",
    "{'params': ['a, b', 1, 0]}",
    "{'params': ['a', 7], 'params': []}",
    "{'params': [01]}",
    "{'params': [1, ]}",
    "{'a': 1, }",
    "{'a': 01}",
    "{'a': 1x}",
    "{'name\": 'a'}",
    "{'name': '\x01'}",
    "\x01\x01\x01",
    "{\"name\": 'a', 'from_addr': \"\"}",
]


def test_plain_records_are_read_like_all_others(spark):
    tx = F.col("tx")
    plain = txrecord.decode(tx)
    df = spark.createDataFrame([(s,) for s in SAMPLES + BORDER], "tx string")
    assert df.select(tx, plain.alias("a"), txrecord._decode_any(tx).alias("b")).where(~F.col("a").eqNullSafe(F.col("b"))).collect() == []
    usual = "{'fee': 1.5e-05, 'from_addr': '0xAb', 'name': 'relay', 'params': ['0xcd', 0], 'status': 1, 'note': None}"
    assert spark.range(1).select(F.lit(usual).rlike(txrecord.PLAIN_RECORD)).first()[0]


def test_flat_records_are_readable(spark):
    tx = F.col("tx")
    df = spark.createDataFrame([(s,) for s in SAMPLES + BORDER], "tx string")
    assert df.where(txrecord.is_flat_record(tx) & ~txrecord.decode(tx)["ok"]).collect() == []
    flat = {r.tx for r in df.where(txrecord.is_flat_record(tx)).collect()}
    assert "{'name': 0}" in flat and "{'name': 'a'}}" not in flat
    unreadable = {r.tx for r in history.unreadable_items(df).collect()}
    assert unreadable == {s for s in SAMPLES + BORDER if s is not None} - {r.tx for r in df.where(txrecord.decode(tx)["ok"]).collect()}

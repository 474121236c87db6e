"""Hand-worked values; the payloads and accounts here are made up for the tests."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from quantlake.functions import numbers, time
from quantlake.operators import dimension, tables
from quantlake.operators.ingest import _plain_number
from quantlake.plans import pipelines
from quantlake.session import work_path
from quantlake.sources.payloads import is_parseable


def values(spark, texts, expression):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").coalesce(1)
    return [r[0] for r in rows.orderBy("i").select(expression(F.col("t"))).collect()]


def test_bodies_are_valid_whatever_their_size_and_keys(spark):
    large = json.dumps({"items": ["x" * 1000] * 20_000})
    bodies = ['{"a": 1}', '{"a": 1, "a": 2}', large, " [] ", '{"a": 1', '{"a": 1} x', '{"a": 1}}', "{} {}", "{}, {}", "{}] x", "", None]
    assert values(spark, bodies, is_parseable) == [True] * 4 + [False] * 7 + [values(spark, [None], is_parseable)[0]]
    assert not values(spark, [None], is_parseable)[0]


def test_instants(spark):
    texts = ["2024-10-20", "12:30:00", "2024-10-20T12:30:00+00", "2024-10-20T12:30:00+0200", "2024-10-20T12:30:00",
             "2024-10-20T12:30:00.5-05:00", "", "soon", None]
    micros = values(spark, texts, lambda c: F.unix_micros(time.parse_instant(c)))
    at = lambda *t: int(datetime(2024, 10, 20, *t, tzinfo=timezone.utc).timestamp() * 1e6)
    assert micros == [at(), None, at(12, 30), at(10, 30), at(12, 30), at(17, 30, 0, 500_000), None, None, None]
    assert values(spark, ["99999999999999999", "0", "x"], lambda c: F.unix_micros(time.epoch_millis_to_instant(c))) == [
        None, 0, None]


def test_whole_numbers(spark):
    assert values(spark, ["12.0000001", "12.0", "12", "1e3", "x", None], numbers.to_long) == [None, 12, 12, 1000, None, None]


def test_a_null_frequency_code_fails(spark):
    legacy = spark.createDataFrame([(None, 1)], "frequency_type string, frequency int")
    with pytest.raises(Exception, match="unknown frequency type code"):
        tables.recode_frequency_type(legacy, tables.frequency_type_dictionary(spark)).collect()


def test_stored_rows_that_share_a_key_stay(spark):
    master = spark.createDataFrame([(1, "A", "x"), (2, "A", "y"), (3, "B", "z")], "id long, symbol string, note string")
    feed = spark.createDataFrame([("A", "new"), ("C", "c")], "symbol string, note string")
    got = dimension.upsert_dimension(master, feed, ["symbol"], ["note"], first_seen=None)
    assert sorted(map(tuple, got.collect())) == [(1, "A", "new"), (2, "A", "new"), (3, "B", "z"), (4, "C", "c")]


def test_accounts_keep_their_ids_across_loads(spark, root):
    out = work_path(spark, "test-accounts")
    body = lambda *numbers_: json.dumps([{"securitiesAccount": {"accountNumber": n, "type": "CASH"}} for n in numbers_])
    schema = "payload_id long, dataset string, fetched_at timestamp, request_params map<string,string>, body string"
    stored = {}
    for day, accounts in ((1, ("M1", "M2")), (2, ("A0", "M1"))):
        landed = spark.createDataFrame([(day, "accounts", datetime(2024, 9, day), {}, body(*accounts))], schema)
        summary = dict(pipelines.run_account_snapshot_load(spark, landed, f"{root}/instrument_master.parquet", out).collect())
        latest = spark.read.parquet(f"{out}/securities_account")
        stored[day] = {r.account_number: r.id for r in latest.collect()}
    assert stored == {1: {"M1": 1, "M2": 2}, 2: {"M1": 1, "M2": 2, "A0": 3}}
    assert summary["accounts"] == 3 and summary["positions_appended"] == 0


def test_only_double_quotes_make_json(spark):
    # the bodies are made up
    bodies = ["{'a':1}", '{"a":"it\'s"}', '{"a":"\\"\'"}', "[1, 'x']", '{"a\\\\":1}', '{"a":"' + "\\\\n" * 20_000 + '"}']
    frame = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in frame.select(is_parseable("body")).collect()] == [False, True, True, False, True, True]


def test_numbers_without_an_exponent(spark):
    texts = ["1.23456789E7", "1.0E-5", "1.2345678E7", "12.50", "true", "-2.5E8", None]
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in frame.select(_plain_number(F.col("t"))).collect()]
    assert got == ["12345678.9", "0.00001", "12345678.0", "12.50", "true", "-250000000.0", None]

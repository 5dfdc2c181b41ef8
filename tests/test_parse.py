"""Messages to bronze: the parser against a plain-Python reading of the rules."""

from __future__ import annotations

import json
import math

import pytest
from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from pinglake import operators as ops
from pinglake.functions.messages import decode_ping_value, encode_ping_value
from pinglake.plans import batch
from pinglake.plans.tables import Tables
from tests.fixtures import T0, messages_df, ping_messages

INT32 = (-(2**31), 2**31 - 1)


def reference_parse(value: bytes | None) -> tuple:
    """One message to its five ping fields, by the rules and nothing else."""
    nothing = (None,) * 5
    if value is None:
        return nothing
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return nothing
    if not isinstance(obj, dict):
        return nothing

    def number(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    speed = obj.get("speed")
    speed = speed if isinstance(speed, int) and not isinstance(speed, bool) and INT32[0] <= speed <= INT32[1] else None
    vid = obj.get("vehicle_id")
    return (
        vid if isinstance(vid, str) else None,
        number(obj.get("latitude")),
        number(obj.get("longitude")),
        speed,
        number(obj.get("timestamp")),
    )


def _key(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


FIELDS = ("vehicle_id", "latitude", "longitude", "speed", "timestamp")


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_parse_matches_reference_reading(spark, data_root, table_set):
    messages = Tables(spark, f"{data_root}/{table_set}").gps_messages()
    assert ops.parse_pings(messages).count() == messages.count()
    key = ("msg_partition", "msg_offset")
    raw = {(r.msg_partition, r.msg_offset): r.value for r in messages.select(*key, "value").collect()}
    parsed = ops.parse_pings(messages, keep=key).collect()
    assert len(parsed) == len(raw)
    mismatches = [
        (raw[(r.msg_partition, r.msg_offset)], _key(r[:5]))
        for r in parsed
        if _key(r[:5]) != _key(reference_parse(raw[(r.msg_partition, r.msg_offset)]))
    ]
    assert not mismatches[:5]


def test_fixture_messages_give_one_row_each(spark):
    bronze = ops.parse_pings(messages_df(spark, ping_messages()), F.lit("2024-01-01 00:00:00").cast("timestamp"))
    rows = bronze.collect()
    assert len(rows) == 15
    assert rows[-1].asDict() | {"ingestion_time": None} == dict.fromkeys(bronze.columns)
    assert rows[10].speed is None and rows[13].speed is None  # missing and fractional speed
    assert {r.ingestion_time for r in rows} == {rows[0].ingestion_time}


@pytest.mark.parametrize(
    "payload, expected",
    [
        (b"", (None,) * 5),
        (None, (None,) * 5),
        (b"null", (None,) * 5),
        (b'["V-1", 1.0, 2.0]', (None,) * 5),
        (b'{"vehicle_id": "V-1", "latitude": 1.5, "lon', (None,) * 5),
        (b'{"vehicle_id": "V-\xff1", "latitude": 1.5}', (None,) * 5),  # invalid UTF-8 inside a string
        (b"\xff\xfe\x00garbage\xc3", (None,) * 5),
        (b'{"vehicle_id": "V-1", "speed": "85", "timestamp": "1.5"}', ("V-1", None, None, None, None)),
        (b'{"vehicle_id": "V-1", "speed": 3000000000, "latitude": 47}', ("V-1", 47.0, None, None, None)),
        (b'{"vehicle_id": "V-1 ", "Speed": 5, "timestamp": NaN}', ("V-1 ", None, None, None, float("nan"))),
        (b'{"timestamp": 1717804859.999, "vehicle_id": "v-7", "heading": 3, "diag": "x"}',
         ("v-7", None, None, None, 1717804859.999)),
        (b"{'vehicle_id': 'V-1'}", (None,) * 5),  # single quotes are not JSON
        (b'{"vehicle_id": 7, "speed": 5}', (None, None, None, 5, None)),
        (b'{"vehicle_id" : "V-9" , "latitude": "NaN", "longitude": NaN}', ("V-9", None, float("nan"), None, None)),
        (b'{"vehicle_id":"V-8","timestamp":"Infinity"}', ("V-8", None, None, None, None)),
    ],
)
def test_malformed_and_mistyped_messages(spark, payload, expected):
    row = ops.parse_pings(messages_df(spark, [payload])).collect()[0]
    assert _key(row[:5]) == _key(expected)
    assert _key(reference_parse(payload)) == _key(expected)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_encode_then_parse_restores_pings(spark, data_root, table_set):
    bronze = Tables(spark, f"{data_root}/{table_set}").bronze_pings()
    encoded = batch.encode_ping_messages(spark, f"{data_root}/{table_set}")
    assert encoded.columns == ["value"] and encoded.count() == bronze.count()
    pairs = bronze.select(
        F.struct(*FIELDS).alias("orig"), decode_ping_value(encode_ping_value()).alias("back")
    ).collect()
    for orig, back in pairs:
        assert _key(tuple(back)) == _key(tuple(orig))


def test_fixture_timestamp_is_kept_exactly(spark):
    row = ops.parse_pings(messages_df(spark, ping_messages()[3:4])).collect()[0]
    assert row.timestamp == T0 + 59.999


def test_parser_runs_once_per_message(spark, sf001):
    plan = batch.messages_to_silver(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json(") == 1
    assert plan.index("Filter (isnotnull(speed") < plan.index("Generate inline")  # the filter runs after the parse


def test_plain_fields_are_found_once_and_read_by_compiled_code(spark, sf001):
    plan = batch.parse_messages(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(regexp_replace(") == 1
    assert "transform(array(split(" not in plan  # Spark does not compile lambda functions


def test_source_columns_are_kept_beside_odd_messages(spark):
    rows = [(1, None), (1, b""), (2, b'{"speed":5}'), (2, b'{"speed":5}'), (None, b"\xff")]
    df = spark.createDataFrame(rows, "n int, value binary")
    parsed = ops.parse_pings(df, keep=("value", "n")).collect()
    assert [(r.n, r.value, r.speed) for r in parsed] == [(n, v, 5 if n == 2 else None) for n, v in rows]


json_values = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**40), 2**40),
    st.floats(allow_nan=True, allow_infinity=False, width=64),
    st.text(max_size=8),
    st.lists(st.integers(0, 9), max_size=2),
)
objects = st.dictionaries(
    st.sampled_from(["vehicle_id", "latitude", "longitude", "speed", "timestamp", "Speed", "heading", "diag"]),
    json_values,
    max_size=8,
)


def _payload(obj, cut):
    text = json.dumps(obj, allow_nan=True)
    return text[: len(text) - cut].encode() if cut else text.encode()


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(objects, st.integers(0, 3)), min_size=1, max_size=40))
def test_generated_payloads(spark, cases):
    payloads = [_payload(obj, cut) for obj, cut in cases]
    rows = ops.parse_pings(messages_df(spark, payloads)).collect()
    for payload, row in zip(payloads, rows):
        assert _key(row[:5]) == _key(reference_parse(payload)), payload


def test_encoded_special_doubles_are_bare_tokens(spark):
    rows = [("NaN", float("nan"), float("inf"), 5, float("-inf")), ('x"latitude":"NaN"', None, 1.5, None, 1.0)]
    df = spark.createDataFrame(rows, "vehicle_id string, latitude double, longitude double, speed int, timestamp double")
    texts = [bytes(r.value).decode() for r in ops.encode_pings(df).collect()]
    decoded = [json.loads(t) for t in texts]
    assert decoded[0]["vehicle_id"] == "NaN" and math.isnan(decoded[0]["latitude"])
    assert decoded[0]["longitude"] == float("inf") and decoded[0]["timestamp"] == float("-inf")
    assert decoded[1] == {"vehicle_id": 'x"latitude":"NaN"', "longitude": 1.5, "timestamp": 1.0}
    back = df.select(decode_ping_value(encode_ping_value()).alias("b")).collect()
    assert [_key(tuple(r.b)) for r in back] == [_key(r) for r in rows]

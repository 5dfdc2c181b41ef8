"""Messages and ids on which a lenient reader goes wrong; all are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pinglake import operators as ops
from pinglake.functions import messages
from pinglake.functions.keys import driver_key
from pinglake.sources.registry import snapshot_history

NOTHING = (None, None, None)
CASES = {
    '{"vehicle_id":"V-1","speed":5}': ("V-1", 5, None),
    '{"vehicle_id":"V-1","speed":5} trailing': NOTHING,
    '{"vehicle_id":"V-1","speed":5}{"vehicle_id":"V-2","speed":6}': NOTHING,
    '{"vehicle_id":"V-1","speed":5},{"vehicle_id":"V-2","speed":6}': NOTHING,
    '{"vehicle_id":"V-1","speed":5}]': NOTHING,
    '{"vehicle_id":"V-1"},{"vehicle_id":"end"}]': NOTHING,
    "]": NOTHING,
    '[{"vehicle_id":"V-1","speed":5}]': NOTHING,
    "null": NOTHING,
    '{"vehicle_id":"V-1","latitude":"-INF"}': ("V-1", None, None),
    '{"vehicle_id":"V-1","latitude":"+INF"}': ("V-1", None, None),
    '{"vehicle_id":"V-1","latitude":"1.5"}': ("V-1", None, None),
    '{"vehicle_id":"V-1","latitude":true}': ("V-1", None, None),
    '{"vehicle_id":"V-1","latitude":[1]}': ("V-1", None, None),
    '{"vehicle_id":"V-1","latitude":3}': ("V-1", None, 3.0),
    '{"vehicle_id":"V-1","latitude":-Infinity}': ("V-1", None, float("-inf")),
    '{"vehicle_id":"V-1","latitude":+INF}': NOTHING,
    '{"vehicle_id":"V-1","latitude":-INF}': NOTHING,
    '{"vehicle_id":"V-1","speed":5,"diag":+Infinity}': NOTHING,
    '{"vehicle_id":"+INF \\"-INF","speed":5}': ('+INF "-INF', 5, None),
    '{"vehicle_id":7,"prev":{"vehicle_id":"V-9"},"speed":1}': (None, 1, None),
    '{"vehicle_id":{"a":"b"},"speed":1}': (None, 1, None),
    '{"vehicle_id":"V-1","speed":"5"}': ("V-1", None, None),
}


def test_messages(spark):
    df = spark.createDataFrame([(t.encode(),) for t in CASES], "value binary")
    rows = ops.parse_pings(df, keep=("value",)).collect()
    assert {bytes(r.value).decode(): (r.vehicle_id, r.speed, r.latitude) for r in rows} == CASES


def test_bare_nan_beside_a_quoted_one(spark):
    text = '{"vehicle_id":"V-1","latitude":NaN,"prev":{"latitude":"NaN"}}'
    row = ops.parse_pings(spark.createDataFrame([(text.encode(),)], "value binary")).first()
    assert row.latitude != row.latitude


def test_zeros_keep_their_sign(spark):
    rows = [("V-1", -0.0, 0.0, 5, float("nan")), ("V-2", 0.0, -0.0, 0, -0.0)]
    pings = spark.createDataFrame(rows, "vehicle_id string, latitude double, longitude double, speed int, timestamp double")
    back = ops.parse_pings(ops.encode_pings(pings)).orderBy("vehicle_id").collect()
    assert [[str(v) for v in r[:5]] for r in back] == [[str(v) for v in r] for r in rows]


@pytest.mark.parametrize("vehicle, key", [("V-12", 3), ("V-12\n", None), ("V-12\r", None), ("V-12\n ", None), ("V- 12 ", 3)])
def test_driver_keys_of_line_ends(spark, vehicle, key):
    assert spark.range(1).select(driver_key(F.lit(vehicle))).first()[0] == key


def test_rejected_messages(spark):
    texts = ['{"vehicle_id":"V-1","speed":5}', "noise", None, '{"vehicle_id":"V-1"}', '{"speed":200}', '{"latitude":1,"speed":"9"}']
    df = spark.createDataFrame([(0, i, None, t and t.encode()) for i, t in enumerate(texts)], "msg_partition int, msg_offset long, msg_time timestamp, value binary")
    found = {r.msg_offset: (r.reason, r.value and bytes(r.value).decode()) for r in ops.pings.rejected_messages(df).collect()}
    reasons = {1: "unreadable", 2: "unreadable", 3: "no_speed", 4: "implausible_speed", 5: "no_speed"}
    assert found == {i: (reason, texts[i]) for i, reason in reasons.items()}


def test_registry_history(spark):
    day, made = lambda n: dt.date(2024, 6, n), dt.datetime(2024, 1, 1)
    # Made-up drivers: one moves and comes back, one is missing on the 3rd; nobody was extracted on the 4th.
    rows = [(1, "A", a, made, day(d)) for a, d in (("x", 1), ("x", 2), ("y", 3), ("x", 5), ("x", 6))]
    rows += [(2, "B", None, made, day(d)) for d in (1, 2, 5)]
    df = spark.createDataFrame(rows, "user_id long, name string, address string, created_at timestamp_ntz, snapshot_date date")
    found = {(r.user_id, r.address, r.valid_from.day, r.valid_to and r.valid_to.day) for r in snapshot_history(df).collect()}
    assert found == {(1, "x", 1, 3), (1, "y", 3, 5), (1, "x", 5, None), (2, None, 1, 3), (2, None, 5, 6)}


# Made-up messages, and whether they are plain: nothing in them needs the typed reader.
PLAIN = {
    '{"vehicle_id": "V-1", "latitude": 47.35, "longitude": -0.12, "speed": 0, "timestamp": 1.7178E9}': True,
    ' {"speed":7,"heading":56,"note":"é {,}","timestamp":1717804808.217018,"vehicle_id":""}\n': True,
    '{"speed":1,"speed":2,"latitude":12345678901234567}': True,
    '{"latitude":5,"latitude":-0.0}': False,
    '{"vehicle_id":"a\\"b","speed":5}': False,
    '{"speed":2147483648,"latitude":1.5}': False,
    '{"speed":05}': False,
    '{"speed":5,}': False,
    '{,"speed":5}': False,
    ',"speed":5}': False,
    ' ,{"speed":5}': False,
    '{"speed":5{"latitude":1.5}': False,
    '{ "latitude" : 0.05 , "timestamp" : 100 } ': True,
    '{"latitude":0.00}': False,
    '{}': False,
    '{"speed":5}x': False,
    '{"latitude":"1.5"}': False,
    '{"latitude":NaN}': False,
}


def test_plain_messages_are_read_as_the_typed_reader_reads_them(spark):
    text = F.col("text")
    rows = spark.createDataFrame(list(PLAIN.items()), "text string, plain boolean").select(
        "*", messages._decode_plain(text).isNotNull().alias("found"),
        messages.decode_ping_value(text).cast("string").alias("ping"), messages._decode_typed(text).cast("string").alias("typed"),
    ).collect()
    assert [r.text for r in rows if r.found != r.plain] == []
    assert [r.text for r in rows if r.ping != r.typed] == []

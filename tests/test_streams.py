"""The layer streams: late data, output modes, restarts, and stream equals batch."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pinglake import operators as ops
from pinglake.plans import batch, streams
from pinglake.schemas import BRONZE, SILVER
from pinglake.session import new_run_dir
from pinglake.sources.layers import read_layer, stream_layer
from pinglake.sources.messages import message_file_stream
from pinglake.streaming import (
    UNTIL_CAUGHT_UP,
    LakePaths,
    SinkCheckpointMismatch,
    start_bronze_ingest,
    start_gold_console,
    start_gold_windows,
    start_latest_positions,
    start_silver_clean,
    start_telemetry_streams,
)
from pinglake.streaming.positions import current_positions, position_changelog
from tests.fixtures import T0, messages_df, ping_messages

UTC = dt.timezone.utc

# One vehicle's silver pings, one file per micro-batch, as (offset, speed).
TRACE = [[(5, 10), (50, 20)], [(20, 30)], [(75, 40)], [(30, 60)], [(40, 99)], [(130, 50)]]


def _write_batches(folder: str, batches, bronze: bool = False) -> None:
    os.makedirs(folder, exist_ok=True)
    for i, pings in enumerate(batches):
        if bronze:
            table = pa.table(
                {
                    "vehicle_id": pa.array(["V-1"] * len(pings)),
                    "latitude": pa.array([1.0] * len(pings)),
                    "longitude": pa.array([2.0] * len(pings)),
                    "speed": pa.array([s for _, s in pings], pa.int32()),
                    "timestamp": pa.array([float(T0 + o) for o, _ in pings]),
                    "ingestion_time": pa.array([dt.datetime(2024, 1, 1, tzinfo=UTC)] * len(pings), pa.timestamp("us", tz="UTC")),
                }
            )
        else:
            table = pa.table(
                {
                    "vehicle_id": pa.array(["V-1"] * len(pings)),
                    "speed": pa.array([s for _, s in pings], pa.int32()),
                    "latitude": pa.array([1.0] * len(pings)),
                    "longitude": pa.array([2.0] * len(pings)),
                    "event_time": pa.array(
                        [dt.datetime.fromtimestamp(T0 + o, UTC) for o, _ in pings], pa.timestamp("us", tz="UTC")
                    ),
                }
            )
        path = f"{folder}/batch-{i}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))


def _local(path: str) -> str:
    return path.removeprefix("file:")


def _offset(ts: dt.datetime) -> int:
    return int(ts.replace(tzinfo=UTC).timestamp()) - T0


def test_watermark_trace_in_append_and_update_mode(spark, scratch):
    silver_dir = f"{scratch}/silver"
    _write_batches(_local(silver_dir), TRACE)
    paths = LakePaths(scratch)

    def silver():
        return stream_layer(spark, silver_dir, SILVER, max_files_per_trigger=1)

    query = start_gold_windows(silver(), paths.gold, paths.checkpoint("gold"), UNTIL_CAUGHT_UP)
    query.awaitTermination()
    dropped = sum(op.get("numRowsDroppedByWatermark", 0) for p in query.recentProgress for op in p["stateOperators"])
    assert dropped == 1  # the ping of batch 4, as operators.late.late_pings replays it
    appended = {(_offset(r.start), r.avg_speed, r.total_pings) for r in spark.read.parquet(paths.gold).collect()}
    assert appended == {(0, 30.0, 4), (60, 40.0, 1)}  # window 120 is never closed

    capture = f"{scratch}/console"
    start_gold_console(silver(), paths.checkpoint("console"), UNTIL_CAUGHT_UP, capture_path=capture).awaitTermination()
    emitted = {}
    for r in spark.read.parquet(capture).collect():
        emitted.setdefault(r.batch_id, set()).add((_offset(r.start), r.avg_speed, r.total_pings))
    assert emitted == {
        0: {(0, 15.0, 2)},
        1: {(0, 20.0, 3)},
        2: {(60, 40.0, 1)},
        3: {(0, 30.0, 4)},
        5: {(120, 50.0, 1)},
    }


@pytest.mark.parametrize("bound, kept", [(None, 7), ("10 seconds", 5)])
def test_dedup_state_bound(spark, scratch, bound, kept):
    bronze_dir = f"{scratch}/bronze"
    _write_batches(_local(bronze_dir), TRACE, bronze=True)
    paths = LakePaths(scratch)
    stream = stream_layer(spark, bronze_dir, BRONZE, max_files_per_trigger=1)
    start_silver_clean(stream, paths.silver, paths.checkpoint("silver"), UNTIL_CAUGHT_UP, dedup_within=bound).awaitTermination()
    assert spark.read.parquet(paths.silver).count() == kept


def test_bounded_dedup_needs_a_stream(spark):
    bronze = ops.parse_pings(messages_df(spark, ping_messages()))
    with pytest.raises(Exception):
        ops.clean_pings(bronze, dedup_within="10 seconds").collect()


def _message_file(spark, folder: str, name: str) -> None:
    messages_df(spark, ping_messages()).toPandas().to_parquet(f"{_local(folder)}/{name}.parquet")


def test_restart_and_replay(spark, scratch):
    paths = LakePaths(scratch)
    topic = f"{scratch}/topic"
    os.makedirs(_local(topic), exist_ok=True)

    def ingest():
        start_bronze_ingest(message_file_stream(spark, topic), paths.bronze, paths.checkpoint("bronze"), UNTIL_CAUGHT_UP).awaitTermination()

    def clean():
        stream = stream_layer(spark, paths.bronze, BRONZE)
        start_silver_clean(stream, paths.silver, paths.checkpoint("silver"), UNTIL_CAUGHT_UP).awaitTermination()

    _message_file(spark, topic, "first")
    ingest()
    clean()
    assert read_layer(spark, paths.bronze).count() == 15 and read_layer(spark, paths.silver).count() == 10
    ingest()
    clean()
    assert read_layer(spark, paths.bronze).count() == 15 and read_layer(spark, paths.silver).count() == 10
    _message_file(spark, topic, "again")
    ingest()
    clean()
    assert read_layer(spark, paths.bronze).count() == 30
    assert read_layer(spark, paths.silver).count() == 10
    stamps = read_layer(spark, paths.bronze).groupBy("ingestion_time").count().collect()
    assert sorted(r["count"] for r in stamps) == [15, 15]

    # A file of a micro-batch that never committed is not part of the layer.
    spark.read.parquet(paths.bronze).write.mode("append").parquet(paths.bronze)
    assert read_layer(spark, paths.bronze).count() == 30


def test_existing_sink_with_fresh_checkpoint_is_refused(spark, scratch):
    paths = LakePaths(scratch)
    topic = f"{scratch}/topic"
    os.makedirs(_local(topic), exist_ok=True)
    _message_file(spark, topic, "first")
    start_bronze_ingest(message_file_stream(spark, topic), paths.bronze, paths.checkpoint("bronze"), UNTIL_CAUGHT_UP).awaitTermination()
    with pytest.raises(SinkCheckpointMismatch):
        start_bronze_ingest(message_file_stream(spark, topic), paths.bronze, paths.checkpoint("other"), UNTIL_CAUGHT_UP)


def test_bronze_stream_equals_batch_parse(spark, sf001):
    start = dt.datetime.now(UTC).replace(tzinfo=None)
    landed = streams.bronze_ingest_stream(spark, sf001)
    fields = ["vehicle_id", "latitude", "longitude", "speed", "timestamp"]
    batch_rows = batch.parse_messages(spark, sf001).select(fields)
    assert landed.select(fields).exceptAll(batch_rows).count() == 0
    assert batch_rows.exceptAll(landed.select(fields)).count() == 0
    first = landed.agg(F.min("ingestion_time")).first()[0]
    assert first >= start - dt.timedelta(seconds=1)


def test_silver_and_gold_streams_equal_batch(spark, sf001):
    silver_stream = streams.silver_clean_stream(spark, sf001)
    silver_batch = batch.clean_pings(spark, sf001)
    key = ["vehicle_id", "event_time"]
    assert Counter(map(tuple, silver_stream.select(key).collect())) == Counter(map(tuple, silver_batch.select(key).collect()))

    gold = streams.gold_windows_stream(spark, sf001).collect()
    closed = batch.speed_windows_closed(spark, sf001).collect()
    assert {(r.start, r.vehicle_id, r.total_pings) for r in gold} == {(r.start, r.vehicle_id, r.total_pings) for r in closed}
    assert len(gold) == len(closed)

    console = streams.gold_console_stream(spark, sf001).collect()
    assert {(r.start, r.vehicle_id, r.total_pings) for r in console} == {
        (r.start, r.vehicle_id, r.total_pings) for r in batch.speed_windows(spark, sf001).collect()
    }


def test_telemetry_streams_equal_batch_backfill(spark, sf001):
    gold = streams.telemetry_streams(spark, sf001)
    root = gold.inputFiles()[0].split("/gold/")[0]
    expected = ops.closed_speed_windows(batch.messages_to_silver(spark, sf001)).collect()
    key = lambda rows: {(r.start, r.vehicle_id, r.total_pings) for r in rows}
    assert key(gold.collect()) == key(expected)
    silver = read_layer(spark, LakePaths(root).silver)
    means = {(r.start, r.vehicle_id): r.avg_speed for r in ops.speed_windows(silver).collect()}
    assert all(r.avg_speed == pytest.approx(means[r.start, r.vehicle_id]) for r in gold.collect())
    assert silver.count() == batch.messages_to_silver(spark, sf001).count()
    assert read_layer(spark, LakePaths(root).bronze).count() == batch.parse_messages(spark, sf001).count()


def test_positions_stream_keeps_the_newest(spark, scratch, sf001):
    silver_dir = f"{scratch}/silver"
    # The second batch brings a ping of the same second, the third a late one.
    _write_batches(_local(silver_dir), [[(50, 20)], [(50, 99)], [(10, 7)], [(70, 5)]])
    changelog = f"{scratch}/changelog"
    stream = stream_layer(spark, silver_dir, SILVER, max_files_per_trigger=1)
    start_latest_positions(stream, changelog, f"{scratch}/ckpt", UNTIL_CAUGHT_UP, snapshot_every=2).awaitTermination()
    rows = current_positions(spark, changelog).collect()
    assert [(r.vehicle_id, r.speed, _offset(r.event_time)) for r in rows] == [("V-1", 5, 70)]
    published = sorted((_offset(r.event_time), r.speed) for r in position_changelog(spark, changelog).collect())
    assert published == [(50, 20), (70, 5)]  # equally new and late pings publish nothing
    snapshots = spark.read.parquet(f"{changelog}/snapshots").collect()
    assert {(r.up_to, r.speed) for r in snapshots} >= {(1, 20), (3, 5)}

    positions = streams.latest_positions_stream(spark, sf001).collect()
    expected = batch.latest_positions(spark, sf001).collect()
    assert {(r.vehicle_id, r.event_time) for r in positions} == {(r.vehicle_id, r.event_time) for r in expected}
    assert len(positions) == len(expected)


def test_console_view_prints_every_changed_row(spark, scratch, capfd):
    silver_dir = f"{scratch}/silver"
    _write_batches(_local(silver_dir), [[(60 * i, i) for i in range(45)]])
    stream = stream_layer(spark, silver_dir, SILVER)
    start_gold_console(stream, f"{scratch}/ckpt", UNTIL_CAUGHT_UP).awaitTermination()
    assert sum("V-1" in line for line in capfd.readouterr().out.splitlines()) == 45


def test_repeats_without_a_time_stay_out_within_the_bound(spark, scratch):
    bronze_dir = f"{scratch}/bronze"
    _write_batches(_local(bronze_dir), [[(5, 10)]] * 3, bronze=True)
    for i in range(3):
        path = f"{_local(bronze_dir)}/batch-{i}.parquet"
        table = pq.read_table(path)
        pq.write_table(table.set_column(table.schema.get_field_index("timestamp"), "timestamp", pa.array([None], pa.float64())), path)
        os.utime(path, (1_700_000_000 + 10 * i, 1_700_000_000 + 10 * i))
    paths = LakePaths(scratch)
    stream = stream_layer(spark, bronze_dir, BRONZE, max_files_per_trigger=1)
    start_silver_clean(stream, paths.silver, paths.checkpoint("silver"), UNTIL_CAUGHT_UP, dedup_within="1 hour").awaitTermination()
    assert spark.read.parquet(paths.silver).count() == 1


def test_stream_jobs_on_empty_bronze(spark, scratch):
    spark.createDataFrame([], BRONZE).write.parquet(f"{scratch}/bronze_pings.parquet")
    assert streams.gold_console_stream(spark, scratch).count() == 0
    assert streams.latest_positions_stream(spark, scratch).count() == 0


def test_live_run(spark, scratch):
    """All three run at once with their own triggers, before any layer exists, and resume."""
    topic, paths = f"{scratch}/topic", LakePaths(scratch)
    os.makedirs(_local(topic))
    for name, bronze_rows in (("first", 15), ("again", 30)):
        running = start_telemetry_streams(spark, message_file_stream(spark, topic), paths)
        try:
            assert set(running) == {"bronze", "silver", "gold"} and all(q.isActive for q in running.values())
            _message_file(spark, topic, name)
            for query in running.values():
                query.processAllAvailable()
            assert all(q.isActive for q in running.values())
        finally:
            for query in running.values():
                query.stop()
        assert read_layer(spark, paths.bronze).count() == bronze_rows
        assert read_layer(spark, paths.silver).count() == 10


@pytest.fixture(scope="module")
def one_file_and_many(spark, data_root):
    """The same tables twice: each in one file, and each in a folder of three."""
    root = new_run_dir(spark, "folder-tables")
    for name, order in (("gps_messages", "msg_time"), ("bronze_pings", "ingestion_time"), ("users_extracts", "snapshot_date")):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").repartitionByRange(3, order).write.parquet(f"{root}/{name}.parquet")
    return f"{data_root}/sf0.001", root


@pytest.mark.parametrize(
    "job", ["bronze_ingest_stream", "silver_clean_stream", "gold_console_stream", "speeding_alerts_stream", "latest_positions_changelog"]
)
def test_tables_may_be_folders(spark, one_file_and_many, job):
    def rows(root):
        found = getattr(streams, job)(spark, root)
        return Counter(found.select("vehicle_id", *[c for c in ("event_time", "timestamp", "start") if c in found.columns]).collect())

    one, many = map(rows, one_file_and_many)
    assert one and {str(k): n for k, n in one.items()} == {str(k): n for k, n in many.items()}

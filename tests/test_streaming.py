"""Streaming pipelines over files delivered in several rounds, with restarts in between."""

from __future__ import annotations

import datetime as dt
import os

from statframe.streaming import (
    RAW_RETURNS_SCHEMA,
    CHANGES_SCHEMA,
    daily_return_counts,
    ingest_returns,
    merge_register_changes,
    published_registers,
    read_daily_counts,
    read_latest_returns,
    read_register,
    upsert_latest_returns,
)

# made-up raw returns: a resubmission, a late older submission and a row delivered twice
ROUND_1 = [
    ("R1", "1", "x", "2021Q1", "M1A", "A1", "10.00", "0", "1", "true", "2021-04-02 10:00:00", None),
    ("R2", "2", "x", "2021Q1", "M1A", "A1", "5.00", "0", "1", "true", "2021-04-02 11:00:00", None),
]
ROUND_2 = [
    ("R3", "1", "x", "2021Q1", "M1A", "A1", "12.00", "0", "1", "true", "2021-05-01 09:00:00", None),
    ("R2", "2", "x", "2021Q1", "M1A", "A1", "5.00", "0", "1", "true", "2021-04-02 11:00:00", None),
    ("R0", "1", "x", "2021Q1", "M1A", "A1", "1.00", "0", "1", "true", "2021-04-01 08:00:00", None),
]


def deliver(spark, folder: str, name: str, rows, schema: str) -> None:
    staging = f"{folder}/staging_{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    os.makedirs(f"{folder}/inbox", exist_ok=True)
    for i, f in enumerate(sorted(n for n in os.listdir(staging) if n.endswith(".parquet"))):
        os.replace(f"{staging}/{f}", f"{folder}/inbox/{name}_{i}.parquet")


def run_rounds(spark, folder, start, rounds, schema=RAW_RETURNS_SCHEMA):
    for i, rows in enumerate(rounds):
        deliver(spark, folder, f"r{i}", rows, schema)
        start().awaitTermination()
    start().awaitTermination()


def remembers_on_disk(checkpoint: str) -> bool:
    with open(f"{checkpoint}/offsets/0") as log:
        return "RocksDBStateStoreProvider" in log.read()


def test_ingest_writes_each_return_once(spark, scratch_dir):
    def start():
        return ingest_returns(spark, f"{scratch_dir}/inbox", f"{scratch_dir}/typed", f"{scratch_dir}/ckpt")

    run_rounds(spark, scratch_dir, start, [ROUND_1, ROUND_2])
    ids = sorted(r.return_id for r in spark.read.parquet(f"{scratch_dir}/typed").collect())
    assert ids == ["R0", "R1", "R2", "R3"]


def test_ids_seen_so_far_may_exceed_memory(spark, scratch_dir):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    deliver(spark, scratch_dir, "only", ROUND_1, RAW_RETURNS_SCHEMA)
    ingest_returns(spark, f"{scratch_dir}/inbox", f"{scratch_dir}/typed", f"{scratch_dir}/ckpt").awaitTermination()
    assert remembers_on_disk(f"{scratch_dir}/ckpt")
    assert spark.conf.get(provider, None) == before


def test_upsert_keeps_newest_return(spark, scratch_dir):
    def start():
        return upsert_latest_returns(spark, f"{scratch_dir}/inbox", f"{scratch_dir}/latest", f"{scratch_dir}/ckpt",
                                     compact_every=2)

    # a third round of one late, older return, so batches land both in and after a compaction
    late = [("R00", "2", "x", "2021Q1", "M1A", "A1", "4.00", "0", "1", "true", "2021-04-01 08:00:00", None)]
    run_rounds(spark, scratch_dir, start, [ROUND_1, ROUND_2, late])
    got = sorted((r.unit_id, r.return_id) for r in read_latest_returns(spark, f"{scratch_dir}/latest").collect())
    assert got == [(1, "R3"), (2, "R2")]
    # a batch costs its own size only: nothing is remembered between batches
    assert not os.path.exists(f"{scratch_dir}/ckpt/state")


def test_daily_counts_include_late_files(spark, scratch_dir):
    def start():
        return daily_return_counts(spark, f"{scratch_dir}/inbox", f"{scratch_dir}/daily", f"{scratch_dir}/ckpt")

    run_rounds(spark, scratch_dir, start, [ROUND_1, ROUND_2])
    got = sorted(tuple(r) for r in read_daily_counts(spark, f"{scratch_dir}/daily").collect())
    assert got == [(dt.date(2021, 4, 1), 1, 1), (dt.date(2021, 4, 2), 2, 2), (dt.date(2021, 5, 1), 1, 1)]
    assert all(remembers_on_disk(f"{scratch_dir}/ckpt/{name}") for name in ("returns_per_day", "units_per_day"))


REGISTER = (
    "unit_id long, enterprise_id long, unit_name string, region_code string, activity_code string, "
    "size_class string, employees int, legal_form string, birth_date date, death_date date, updated_at timestamp_ntz"
)


def test_register_is_published_whole_and_survives_a_replay(spark, scratch_dir):
    t = dt.datetime
    snapshot, table = f"{scratch_dir}/snapshot", f"{scratch_dir}/register"
    # made-up units and changes; the last round brings the insert of unit 7 after its update, and an older insert after that
    rows = [(1, 10, "One", "M1A", "A1", "0-9", 3, "SA", dt.date(2000, 1, 1), None, t(2025, 1, 1)),
            (2, 10, "Two", "M1B", "A1", "0-9", 3, "SA", dt.date(2000, 1, 1), None, t(2025, 1, 1))]
    spark.createDataFrame(rows, REGISTER).write.parquet(snapshot)
    rounds = [
        [(2, 1, "U", t(2025, 3, 1), "New", None, None, None, None, None), (5, 7, "U", t(2025, 3, 5), None, "M3A", None, None, None, None)],
        [(1, 1, "U", t(2025, 2, 1), "Old", "M2A", None, None, None, None), (2, 1, "U", t(2025, 3, 1), "New", None, None, None, None, None),
         (6, 7, "I", t(2025, 3, 6), "Seven", None, None, None, 5, None)],
        [(3, 7, "I", t(2025, 3, 2), "Early", None, None, None, None, None), (4, 2, "D", t(2025, 3, 3), None, None, None, None, None, dt.date(2025, 3, 3))],
    ]

    def start():
        return merge_register_changes(spark, snapshot, f"{scratch_dir}/inbox", table, f"{scratch_dir}/ckpt", publish_every=1)

    def state():
        return sorted((r.unit_id, r.unit_name, r.region_code, r.death_date, r.updated_at) for r in read_register(spark, table).collect())

    run_rounds(spark, scratch_dir, start, rounds[:2], CHANGES_SCHEMA)
    # unit 7 exists from its insert on, so the update before it doesn't count yet
    assert state() == [(1, "New", "M2A", None, t(2025, 3, 1)), (2, "Two", "M1B", None, t(2025, 1, 1)), (7, "Seven", None, None, t(2025, 3, 6))]
    deliver(spark, scratch_dir, "last", rounds[2], CHANGES_SCHEMA)
    start().awaitTermination()
    expected = [(1, "New", "M2A", None, t(2025, 3, 1)), (2, "Two", "M1B", dt.date(2025, 3, 3), t(2025, 3, 3)), (7, "Seven", "M3A", None, t(2025, 3, 6))]
    assert state() == expected

    # as if the last run had stopped after publishing, before its batch was marked as done
    commits = f"{scratch_dir}/ckpt/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{commits}/{name}"):
            os.remove(f"{commits}/{name}")
    start().awaitTermination()
    assert state() == expected
    published = published_registers(spark, table)
    assert published == [0, 1, 2, 3]
    # the register is joined with its changes only, and never sent to the driver for a join with itself
    plan = read_register(spark, table)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") <= 1
    whole = spark.read.parquet(f"{table}/register/batches=3")
    assert sorted((r.unit_id, r.unit_name) for r in whole.collect()) == [(1, "New"), (2, "Two"), (7, "Seven")]

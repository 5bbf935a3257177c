"""Streaming jobs: batches of any size, restarts and late copies."""

import datetime as dt
import os
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerwell.jobs import streams
from ledgerwell.operators import cleaning
from ledgerwell.plans import demand as demand_plan
from ledgerwell.plans import production as plan
from ledgerwell.sources import read_demand_readings, read_prod_readings, table_path


def _split(source: str, folder: str, parts: int) -> list[str]:
    """Writes ``source`` as ``parts`` files in arrival order; returns their paths."""
    table = pq.read_table(source)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _staged(scratch: str, source: str, parts: int):
    staging = os.path.join(scratch, "staging")
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(staging)
    os.makedirs(incoming)
    return _split(source, staging, parts), incoming


def _deliver(paths, incoming):
    for path in paths:
        target = os.path.join(incoming, os.path.basename(path))
        os.link(path, target)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def prod_source(small_dir):
    return table_path(small_dir, "prod_readings")


def test_dedup_stream_across_restart_equals_batch(spark, small_dir, prod_source, scratch_dir):
    parts, incoming = _staged(scratch_dir, prod_source, 6)
    base = os.path.join(scratch_dir, "job")
    _deliver(parts[:2], incoming)
    streams.run_production_dedup(spark, incoming, base, max_files_per_trigger=1)
    _deliver(parts[2:], incoming)
    out = streams.run_production_dedup(spark, incoming, base, max_files_per_trigger=2)
    # A third start with nothing new emits nothing more.
    again = streams.run_production_dedup(spark, incoming, base, max_files_per_trigger=2)
    want = _bag(cleaning.deduplicate(read_prod_readings(spark, small_dir)))
    assert _bag(out) == want
    assert _bag(again) == want


def test_alert_stream_equals_invalid_types(spark, small_dir, prod_source, scratch_dir):
    parts, incoming = _staged(scratch_dir, prod_source, 4)
    _deliver(parts, incoming)
    out = streams.run_invalid_product_alerts(spark, incoming, os.path.join(scratch_dir, "job"),
                                             max_files_per_trigger=1)
    want = cleaning.invalid_values(cleaning.deduplicate(read_prod_readings(spark, small_dir)),
                                   "product_type", plan.ALLOWED_PRODUCTS)
    assert _bag(out) == _bag(want)


def test_demand_stream_equals_batch_cleaning(spark, small_dir, scratch_dir):
    parts, incoming = _staged(scratch_dir, table_path(small_dir, "demand_readings"), 3)
    base = os.path.join(scratch_dir, "job")
    _deliver(parts[:1], incoming)
    streams.run_clean_demand(spark, incoming, base, max_files_per_trigger=1)
    _deliver(parts[1:], incoming)
    out = streams.run_clean_demand(spark, incoming, base, max_files_per_trigger=1)
    assert _bag(out) == _bag(demand_plan.clean_demand(read_demand_readings(spark, small_dir)))


def test_group_stats_stream_counts_late_repeats_once(spark, small_dir, prod_source, scratch_dir):
    parts, incoming = _staged(scratch_dir, prod_source, 5)
    base = os.path.join(scratch_dir, "job")
    _deliver(parts[:3], incoming)
    streams.run_production_group_stats(spark, incoming, base, max_files_per_trigger=1)
    _deliver(parts[3:], incoming)
    out = streams.run_production_group_stats(spark, incoming, base, max_files_per_trigger=1)
    validated = plan.production_stages(read_prod_readings(spark, small_dir)).product_not_null
    want = {(r[0], r[1]): (r[2], r[3]) for r in cleaning.group_stats(validated, plan.VALUE,
                                                                     plan.GROUP_KEYS).collect()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in out.collect()}
    assert got.keys() == want.keys()
    for key, (mean, sd) in want.items():
        assert got[key][0] == pytest.approx(mean, rel=1e-9, abs=1e-9) if mean is not None else got[key][0] is None
        assert got[key][1] == pytest.approx(sd, rel=1e-7, abs=1e-9) if sd is not None else got[key][1] is None


def _stream_of(batches, folder):
    """One file per batch, in order."""
    os.makedirs(folder)
    schema = pa.schema([("production_date", pa.timestamp("us")), ("production_level", pa.float64()),
                        ("location", pa.string()), ("product_type", pa.string())])
    for i, rows in enumerate(batches):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_every_reading_is_emitted_once_however_late(spark, scratch_dir):
    dates = [dt.datetime(2024, 1, 1), dt.datetime(2031, 1, 1), dt.datetime(2024, 1, 2), dt.datetime(2022, 11, 1)]
    rows = [(date, 5.0, "A", "Crude Oil") for date in dates]
    incoming = _stream_of([[rows[0]], [rows[1]], [rows[2], rows[0]], [rows[3], rows[0]]], os.path.join(scratch_dir, "incoming"))
    out = streams.run_production_dedup(spark, incoming, os.path.join(scratch_dir, "job"), max_files_per_trigger=1)
    assert sorted(tuple(r) for r in out.collect()) == sorted(rows)


def test_equal_levels_have_no_deviation_over_batches(spark, scratch_dir):
    rows = [(dt.datetime(2024, 1, day), 0.1, "A", "Crude Oil") for day in range(1, 11)]
    incoming = _stream_of([rows[:3], rows[3:7], rows[7:]], os.path.join(scratch_dir, "incoming"))
    out = streams.run_production_group_stats(spark, incoming, os.path.join(scratch_dir, "job"), max_files_per_trigger=1)
    assert [tuple(r) for r in out.collect()] == [("Crude Oil", "A", 0.1, 0.0)]


def test_seen_readings_are_kept_as_files_and_a_repeated_batch_adds_nothing(spark, scratch_dir):
    rows = [(dt.datetime(2024, 1, day), level, None, "Crude Oil") for day, level in ((1, 0.0), (2, None), (3, 7.5))]
    copies = [(rows[0][0], -0.0, None, "Crude Oil"), rows[1]]
    incoming = _stream_of([rows[:2], [*copies, rows[2]]], os.path.join(scratch_dir, "incoming"))
    jobs = {streams.run_production_dedup: "dedup", streams.run_production_group_stats: "stats"}
    for run, name in jobs.items():
        base = os.path.join(scratch_dir, name)
        first = _bag(run(spark, incoming, base, max_files_per_trigger=1))
        seen = spark.read.parquet(f"{base}/checkpoint/readings").drop("version")
        assert _bag(seen) == Counter(rows)
        # As if the job had stopped before it noted that the last batch was done.
        for note in ("1", ".1.crc"):
            os.remove(f"{base}/checkpoint/commits/{note}")
        assert _bag(run(spark, incoming, base, max_files_per_trigger=1)) == first

"""Snapshot tables, resumable ingest, refreshes and streams: stopped, repeated and resumed."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stayframe.operators import episodes, staging
from stayframe.plans import build
from stayframe.sources import ingest, snapshots, store
from stayframe.sources.tables import read_raw
from stayframe.streaming import culture_stream


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def add(old, new):
    both = new if old is None else old.unionByName(new)
    return both.groupBy("k").agg(F.sum("n").alias("n"))


def test_merges_touch_few_parts_and_count_once(spark, scratch):
    part = F.col("k") % 10
    first = spark.createDataFrame([(i, 1) for i in range(100)], "k long, n long")
    assert snapshots.merge(first, scratch, "t", part, "a", 0, add)
    before = snapshots.newest(spark, scratch, "t")
    more = spark.createDataFrame([(3, 5), (13, 5), (103, 7)], "k long, n long")
    assert snapshots.merge(more, scratch, "t", part, "a", 1, add)
    after = snapshots.newest(spark, scratch, "t")
    assert {p for p in after.folders if after.folders[p] != before.folders[p]} == {"3"}
    assert not snapshots.merge(more, scratch, "t", part, "a", 1, add)
    assert rows_of(snapshots.read(spark, scratch, "t")) == Counter({(i, 6 if i in (3, 13) else 7 if i == 103 else 1): 1 for i in [*range(100), 103]})


def test_a_merge_that_stops_half_way_leaves_the_table_as_it_was(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([(1, 1), (2, 1)], "k long, n long")
    snapshots.merge(rows, scratch, "t", F.col("k"), "a", 0, add)
    with monkeypatch.context() as broken:
        broken.setattr(snapshots, "_publish", lambda *args: 1 / 0)  # stops after the rows, before the manifest
        with pytest.raises(ZeroDivisionError):
            snapshots.merge(rows, scratch, "t", F.col("k"), "a", 1, add)
    # A manifest without _SUCCESS doesn't count either.
    store.create_markers(spark, f"{scratch}/t/manifests/{9:012d}-x", ["part-0.txt"])
    assert rows_of(snapshots.read(spark, scratch, "t")) == {(1, 1): 1, (2, 1): 1}
    assert snapshots.merge(rows, scratch, "t", F.col("k"), "a", 1, add)
    assert rows_of(snapshots.read(spark, scratch, "t")) == {(1, 2): 1, (2, 2): 1}


def test_empty_batches(spark, scratch):
    none = spark.createDataFrame([], "k long, n long")
    assert snapshots.merge(none, scratch, "t", F.col("k"), "a", 0, add)
    assert snapshots.read(spark, scratch, "t").count() == 0
    with pytest.raises(FileNotFoundError):
        snapshots.read(spark, scratch, "other")


def test_ingest_stops_between_two_dates_and_resumes(spark, scratch, monkeypatch):
    lines = [(str(i), f"2150-01-{1 + i % 5:02d} 00:00:{i:02d}") for i in range(40)] + [("x", None), ("y", ""), ("z", "unknown / odd"), ("0", "2150-01-01 00:00:00")]
    source = spark.createDataFrame(lines, "id string, storetime string")
    create = ingest.create_markers

    def stops_after_three(spark, folder, names):
        create(spark, folder, list(names)[:3])
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken:
        broken.setattr(ingest, "create_markers", stops_after_three)
        with pytest.raises(RuntimeError):
            ingest.append_batches(spark, source, scratch)
    assert sorted(ingest.committed_batches(spark, scratch)) == ["", "2150-01-01", "2150-01-02"]
    there = rows_of(ingest.read_appended(spark, scratch, source.columns))
    assert there == Counter(r for r in lines if (r[1] or "")[:10] in ("", "2150-01-01", "2150-01-02"))
    assert ingest.append_batches(spark, source, scratch) == 4
    assert ingest.append_batches(spark, source, scratch) == 0
    assert rows_of(ingest.read_appended(spark, scratch, source.columns)) == Counter(lines)


def test_a_repeated_refresh_changes_nothing(spark, odd, scratch):
    lines = read_raw(spark, odd, "micro_events")
    stays, patients = staging.stage_admissions(read_raw(spark, odd, "admissions")), staging.stage_patients(read_raw(spark, odd, "patients"))
    early = F.col("storetime") < build.REFRESH_CUTOFF
    build.load_features(episodes.episode_features(stays, patients, staging.stage_micro_events(lines.where(early))), scratch)
    expected = rows_of(episodes.episode_features(stays, patients, staging.stage_micro_events(lines.where(early | ~early))))
    for _ in range(2):
        assert rows_of(build.refresh_features(spark, scratch, stays, patients, lines.where(~early).repartition(3))) == expected


def test_streams_survive_a_stop_while_a_table_is_written(spark, odd, scratch, monkeypatch):
    lines = read_raw(spark, odd, "micro_events").where("storetime IS NOT NULL")
    lines.repartitionByRange(3, "storetime").write.parquet(f"{scratch}/landing")
    stays, patients = staging.stage_admissions(read_raw(spark, odd, "admissions")), staging.stage_patients(read_raw(spark, odd, "patients"))

    def run():
        stream = spark.readStream.schema(lines.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/landing")
        culture_stream.start_daily_counts(stream, scratch, f"{scratch}/c1").awaitTermination()
        culture_stream.start_episode_features(stream, stays, patients, scratch, f"{scratch}/c2").awaitTermination()

    publish, calls = snapshots._publish, []

    def stops_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        publish(*args)

    with monkeypatch.context() as broken:
        broken.setattr(snapshots, "_publish", stops_once)
        with pytest.raises(Exception, match="stopped"):
            run()
    run()
    staged = staging.stage_micro_events(lines)
    assert rows_of(snapshots.read(spark, scratch, "daily_organism_counts")) == rows_of(staged.groupBy("event_day", "org_name_l").count())
    assert rows_of(snapshots.read(spark, scratch, "features")) == rows_of(episodes.episode_features(stays, patients, staged))

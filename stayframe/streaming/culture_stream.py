"""Streaming jobs over culture result lines arriving in store-time order.

Lines are read as a stream (for example a file source over a landing folder).
Results are exact however late a line arrives: no watermark drops data, and
per-key state is bounded by the output itself (one row per stay, or per day
and label).

* Staging writes the staged lines and the quarantined (dropped) lines through
  two file sinks; Spark's sink log and the checkpoint make both exactly-once
  across stops and restarts.
* Running tables (daily organism counts, stay features) are snapshot tables. Each batch is
  merged into the parts its lines touch, and the snapshot notes its number; a batch replayed
  after a failure finds itself merged or merges anew, so restarts neither lose nor
  double-count lines.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayframe.operators import episodes, staging
from stayframe.operators.refresh import with_new_events
from stayframe.sources import snapshots, store

RAW_COLUMNS = ("microevent_id", "subject_id", "hadm_id", "chartdate", "charttime",
               "spec_type_desc", "org_name", "comments", "storetime")


def quarantined(lines: DataFrame) -> DataFrame:
    """Lines staging drops, with all raw columns and reason 'blank_org' or 'cancelled'."""
    reason = staging.micro_event_drop_reason("org_name")
    return lines.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _start(df: DataFrame, name: str, checkpoint: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint).queryName(name)
    return w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")


def start_staging(lines: DataFrame, staged_path: str, quarantine_path: str, checkpoint_root: str,
                  available_now: bool = True) -> list[StreamingQuery]:
    """Stage arriving lines into one table and quarantine dropped lines into another."""
    staged = _start(staging.stage_micro_events(lines), "staged_micro_events",
                    f"{checkpoint_root}/staged", available_now)
    q1 = staged.format("parquet").option("path", staged_path).outputMode("append").start()
    q2 = (_start(quarantined(lines), "quarantined_micro_events", f"{checkpoint_root}/quarantine",
                 available_now)
          .format("parquet").option("path", quarantine_path).outputMode("append").start())
    return [q1, q2]


def daily_counts_batch(lines: DataFrame) -> DataFrame:
    staged = staging.stage_micro_events(lines)
    return staged.groupBy("event_day", "org_name_l").agg(F.count(F.lit(1)).alias("n"))


#: Days that one part of the daily counts covers. New lines mostly fall into the newest part.
PART_DAYS = 64


def start_daily_counts(lines: DataFrame, root: str, checkpoint: str, table: str = "daily_organism_counts",
                       available_now: bool = True) -> StreamingQuery:
    """Keep (event_day, org_name_l, n) current; late lines add to their own day."""
    part = F.coalesce(F.floor(F.col("event_day") / PART_DAYS), F.lit(-1))

    def add(old: DataFrame | None, new: DataFrame) -> DataFrame:
        both = new if old is None else old.unionByName(new)
        return both.groupBy("event_day", "org_name_l").agg(F.sum("n").cast("long").alias("n"))

    def fold(batch: DataFrame, batch_id: int) -> None:
        snapshots.merge(daily_counts_batch(batch), root, table, part, "stream", batch_id, add)

    return _start(lines, "daily_organism_counts", checkpoint, available_now).foreachBatch(fold).start()


def _fixed(df: DataFrame, root: str, table: str) -> DataFrame:
    """df as it was when the stream first started: stored then, read back by all batches and restarts."""
    if not store.committed_versions(df.sparkSession, root, table):
        store.write_table(df, root, table)
    return store.read_table(df.sparkSession, root, table)


def start_episode_features(lines: DataFrame, stays: DataFrame, patients: DataFrame, root: str,
                           checkpoint: str, flags: Mapping[str, Sequence[str]] = episodes.DEFAULT_FLAGS,
                           available_now: bool = True, table: str = "features") -> StreamingQuery:
    """Keep the stay feature table current as lines arrive.

    Stays and patients are staged tables that stay as they are when the stream first starts.
    The table begins with a row per base row without events; each batch rewrites only the
    parts with stays that its lines fall in.
    """
    stays, patients = _fixed(stays, root, "stays"), _fixed(patients, root, "patients")
    part = snapshots.hashed_parts("hadm_id")
    none = staging.stage_micro_events(lines.sparkSession.createDataFrame([], lines.schema))
    snapshots.merge(episodes.episode_features(stays, patients, none, flags), root, table, part, "stays")

    def fold(batch: DataFrame, batch_id: int) -> None:
        delta = episodes.stay_event_stats(stays, patients, staging.stage_micro_events(batch), flags)
        snapshots.merge(delta, root, table, part, "stream", batch_id, lambda old, new: with_new_events(old, new, flags))

    return _start(lines, "stream_episode_features", checkpoint, available_now).foreachBatch(fold).start()

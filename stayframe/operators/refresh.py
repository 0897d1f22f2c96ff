"""Add newly stored culture lines to the feature rows of the stays they fall in.

A stay id's event count is a sum over (base row, event) pairs and its flags are maxima, so
new lines only add to the stays they fall in.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayframe.operators.episodes import DEFAULT_FLAGS


def with_new_events(existing: DataFrame, delta: DataFrame,
                    flags: Mapping[str, Sequence[str]] = DEFAULT_FLAGS) -> DataFrame:
    """Feature rows after more events, whose per-stay stats (as of stay_event_stats) are delta.

    Rows whose stay id gains no pair are returned exactly as they were; rows of touched stay
    ids get the old count plus the new pairs and the OR of flags.
    """
    d = delta.select("hadm_id", F.col("n_micro_events").alias("_dn"),
                     *[F.col(f).alias(f"_d_{f}") for f in flags])
    joined = existing.join(d, "hadm_id", "left")
    new = {f: F.greatest(F.col(f), F.col(f"_d_{f}")).cast("int").alias(f) for f in flags}
    new["n_micro_events"] = (F.col("n_micro_events") + F.coalesce("_dn", F.lit(0))).cast("long").alias("n_micro_events")
    return joined.select(*[new.get(c, F.col(c)) for c in existing.columns])

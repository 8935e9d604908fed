"""Throttle the alert stream into notifications to reduce alert fatigue."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.operators.alerts import ALERT_KEY, HIGH
from faultline.operators.payloads import SEND_ORDER, decode_alerts, deduplicate_alerts
from faultline.sources.history import TICK
from faultline.streaming.revising import StateTrackingJob

# Pickle this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(kw_only=True)
class AlertCooldown(StateTrackingJob):
    """Emits at most one notification per subject every ``cooldown_batches``, unless the severity escalates.

    A subject's state holds its last notified alert and the number suppressed since. If an alert arrives
    out of order, notifications are recomputed from that point on.
    """

    cooldown_batches: int = 30

    schema = "alert_type string, entity string, batch_id bigint, severity string, suppressed_before bigint"
    step_schema = "alert_type string, entity string, batch_id bigint, severity string"
    state_type = "struct<batch_id: bigint, is_high: boolean, suppressed: bigint>"

    @property
    def memory_ticks(self) -> int:
        return self.cooldown_batches

    def summarize(self, records: DataFrame) -> DataFrame:
        valid_df = decode_alerts(records).filter("valid")
        return valid_df.select(
            *ALERT_KEY, *SEND_ORDER, "severity", F.col("batch_id").alias(TICK)
        )

    def steps(self, summaries: DataFrame) -> DataFrame:
        return deduplicate_alerts(summaries)

    def fold(self, steps: DataFrame, states: DataFrame) -> DataFrame:
        # Attach the state each alert would produce if notified. Saved states have a null batch_id and sort first.
        candidate_state = F.struct(
            "batch_id", F.col("severity") == HIGH, F.lit(0)
        ).cast(self.state_type)
        df = steps.withColumn("state", candidate_state).unionByName(
            states, allowMissingColumns=True
        )
        subject_window = Window.partitionBy(*self.subject).orderBy("batch_id")
        df = df.withColumn(
            "is_first", F.row_number().over(subject_window) == 1
        ).sortWithinPartitions(*self.key)
        schema = df.withColumns(
            {"before": F.col("state"), "after": F.col("state")}
        ).schema.toNullable()
        transitions_df = df.mapInArrow(
            partial(_apply_cooldown, cooldown_batches=max(self.cooldown_batches, 1)),
            schema,
        )
        return transitions_df.filter(F.col("batch_id").isNotNull()).drop(
            "state", "is_first"
        )

    def reported(self, transitions_df: DataFrame) -> DataFrame:
        notified_df = transitions_df.filter(
            F.col("after.batch_id") == F.col("batch_id")
        )
        return notified_df.withColumn(
            "suppressed_before", F.zeroifnull("before.suppressed")
        )

    def outlasts_memory(self, state: Column) -> Column:
        return state["suppressed"] > 0


def _apply_cooldown(
    chunks: Iterator[pa.RecordBatch], cooldown_batches: int
) -> Iterator[pa.RecordBatch]:
    """Add ``before`` and ``after`` state columns to the sorted alerts, carrying state across Arrow batches."""
    prev_state = None
    for chunk in chunks:
        candidates = pa.concat_arrays(
            [chunk["state"][:1] if prev_state is None else prev_state, chunk["state"]]
        )
        is_first = np.append(True, chunk["is_first"].to_numpy(zero_copy_only=False))
        batch_ids, is_high, suppressed = (
            field.to_numpy(zero_copy_only=False) for field in candidates.flatten()
        )

        indices = np.arange(len(candidates))
        state_idx = np.maximum.accumulate(
            indices * _notification_mask(batch_ids, is_high, is_first, cooldown_batches)
        )
        state_arrays = [
            batch_ids[state_idx],
            is_high[state_idx],
            suppressed[state_idx] + indices - state_idx,
        ]
        after = pa.StructArray.from_arrays(state_arrays, fields=list(candidates.type))
        prev_state = after[-1:]
        before = pc.if_else(chunk["is_first"], None, after[:-1])
        yield chunk.append_column("before", before).append_column("after", after[1:])


def _notification_mask(
    batch_ids: np.ndarray,
    is_high: np.ndarray,
    is_first: np.ndarray,
    cooldown_batches: int,
) -> np.ndarray:
    """Return a boolean mask of the alerts that trigger a notification.

    Each decision depends on the previous notification, which a window function cannot express.
    Instead, each alert points to the next one that would be notified after it. The notified alerts
    form the chain starting at the first alert, which is traversed by pointer doubling.
    """
    count = len(batch_ids)
    gaps = np.minimum(
        np.diff(batch_ids, prepend=0).view(np.uint64), cooldown_batches
    ).astype(np.int64)
    logical_time = np.cumsum(np.where(is_first, cooldown_batches, gaps))
    cooldown_end_idx = np.searchsorted(logical_time, logical_time + cooldown_batches)
    next_high_idx = np.minimum.accumulate(
        np.where(is_high, np.arange(count), count)[::-1]
    )[::-1]
    next_idx = np.append(
        np.where(
            is_high, cooldown_end_idx, np.minimum(cooldown_end_idx, next_high_idx)
        ),
        count,
    )

    is_notified = np.arange(count + 1) == 0
    while next_idx[0] < count:
        is_notified[next_idx[is_notified]] = True
        next_idx = next_idx[next_idx]
    return is_notified[:-1]

"""Streaming error rate jobs for sliding-window alerts, alert level transitions and the top five failing URLs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.functions.clock import MINUTE, batch_number, batch_start, period_start
from faultline.operators.alerts import (
    OK,
    get_eligible_checks,
    severity_level,
    detect_alerts_from_counts,
    with_thresholds,
)
from faultline.operators.counts import (
    ENTITY_KEY,
    merge_counts,
    count_by_entity,
    top_offenders,
)
from faultline.operators.parsing import parse_requests
from faultline.policy import (
    BATCH_SECONDS,
    DEFAULT_THRESHOLDS,
    ENTITY_RULES,
    PERIOD_SECONDS,
    URL,
    Thresholds,
    rule_value,
)
from faultline.sources.history import TICK, seconds_to_ticks, upsert_by_day
from faultline.sources.tables import read_or_empty
from faultline.streaming.revising import (
    Delivery,
    StateTrackingJob,
    ReportingJob,
    RevisingJob,
)

WINDOW_MINUTES = 5


def _requests_by_period(records: DataFrame, period_seconds: int) -> DataFrame:
    """Parse requests and set ``tick`` to the first tick of each request's period."""
    return parse_requests(records).withColumn(
        TICK, batch_number(period_start("record_time", period_seconds))
    )


def _sliding_window_counts(counts: DataFrame, last_minute_offset: int) -> DataFrame:
    """Sum per-minute counts over sliding windows whose last minute is ``last_minute_offset`` ticks after the first.

    Each output row holds the counts for every window starting from ``tick`` through ``last_tick``. Entities with no
    errors are dropped. A minute is added to its entity's running sums at the first window containing it and subtracted
    after the last, so a task sorts two rows per input row and needs no per-window aggregation table.
    """
    ticks_per_minute = seconds_to_ticks(MINUTE)
    measures = ("total", "errors")

    def build_delta(offset: int, sign: int) -> Column:
        return F.struct(
            (F.col(TICK) + offset).alias(TICK),
            *((F.col(name) * sign).alias(name) for name in measures),
        )

    # Repartition first so that rows are doubled only after the shuffle.
    deltas = counts.repartition(*ENTITY_KEY).select(
        *ENTITY_KEY,
        F.inline(
            F.array(
                build_delta(-last_minute_offset, 1), build_delta(ticks_per_minute, -1)
            )
        ),
    )
    entity_window = Window.partitionBy(*ENTITY_KEY).orderBy(TICK)
    running_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    unbounded_window = entity_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_counts = deltas.select(
        *ENTITY_KEY,
        TICK,
        (F.lead(TICK).over(entity_window) - ticks_per_minute).alias("last_tick"),
        *(F.sum(name).over(running_window).alias(name) for name in measures),
        (F.max("errors").over(unbounded_window) > 0).alias("failing"),
    )
    # When several deltas share a tick, only the last row has complete sums and a non-empty range of windows.
    return window_counts.filter(
        F.col("failing") & (F.col("total") > 0) & (F.col(TICK) <= F.col("last_tick"))
    ).drop("failing")


@dataclass(kw_only=True)
class SlidingAlerts(ReportingJob):
    """Alerts over windows that slide by one minute, to catch entities with too few requests in any single batch."""

    thresholds: Thresholds = DEFAULT_THRESHOLDS
    minutes: int = WINDOW_MINUTES

    schema = (
        "window_start timestamp, alert_type string, entity string, total_requests bigint, "
        "error_rate double, severity string"
    )
    key = ("window_start", "alert_type", "entity")

    def summarize(self, records: DataFrame) -> DataFrame:
        return count_by_entity(
            _requests_by_period(records, MINUTE), [TICK], ENTITY_RULES
        )

    def revise(self, delivery: Delivery) -> None:
        last_minute_offset = seconds_to_ticks((self.minutes - 1) * MINUTE)
        window_starts = delivery.touched.widened(before=last_minute_offset)
        counts = delivery.so_far(window_starts.widened(after=last_minute_offset))
        alert_intervals = detect_alerts_from_counts(
            _sliding_window_counts(counts, last_minute_offset),
            self.thresholds,
            [TICK, "last_tick"],
        )
        alerts = alert_intervals.withColumn(
            TICK,
            F.explode(F.sequence(TICK, "last_tick", F.lit(seconds_to_ticks(MINUTE)))),
        )
        self.report(
            delivery,
            window_starts,
            alerts.withColumn("window_start", batch_start(F.col(TICK))),
        )


@dataclass(kw_only=True)
class AlertTransitions(StateTrackingJob):
    """Reports alert level transitions: when an entity starts alerting, changes severity or recovers.

    Only non-OK levels are kept as state between micro-batches.
    """

    thresholds: Thresholds = DEFAULT_THRESHOLDS

    schema = "alert_type string, entity string, batch_id bigint, previous_level string, level string, error_rate double"
    step_schema = "alert_type string, entity string, batch_id bigint, level string, error_rate double"
    state_type = "string"

    def summarize(self, records: DataFrame) -> DataFrame:
        return count_by_entity(_requests_by_period(records, BATCH_SECONDS), [TICK])

    def steps(self, summaries: DataFrame) -> DataFrame:
        checks = with_thresholds(
            get_eligible_checks(merge_counts(summaries, [TICK])), self.thresholds
        )
        level = severity_level(
            F.col("error_rate"), F.col("threshold"), rule_value("high_severity_above")
        )
        return checks.withColumns(
            {
                "alert_type": rule_value("alert_type"),
                "batch_id": F.col(TICK),
                "level": level,
            }
        )

    def fold(self, steps: DataFrame, initial_states: DataFrame) -> DataFrame:
        previous_level = F.lag("level").over(
            Window.partitionBy(*self.subject).orderBy("batch_id")
        )
        state_columns = {
            "before": F.coalesce(previous_level, "state", F.lit(OK)),
            "after": F.col("level"),
        }
        return steps.join(initial_states, list(self.subject), "left").withColumns(
            state_columns
        )

    def reported(self, steps_with_state: DataFrame) -> DataFrame:
        return steps_with_state.filter(
            F.col("before") != F.col("after")
        ).withColumnRenamed("before", "previous_level")

    def outlasts_memory(self, state: Column) -> Column:
        return state != OK


@dataclass(kw_only=True)
class TopFailingUrls(RevisingJob):
    """Ranks the five URLs with the highest error rates in each period, updating as records arrive."""

    output: str

    schema = "period_start timestamp, rank int, url string, total_requests bigint, error_rate double"

    def summarize(self, records: DataFrame) -> DataFrame:
        return count_by_entity(
            _requests_by_period(records, PERIOD_SECONDS), [TICK], [URL]
        )

    def revise(self, delivery: Delivery) -> None:
        top_urls = top_offenders(
            merge_counts(delivery.so_far(delivery.touched), [TICK]), [TICK]
        )
        start_time = batch_start(F.col(TICK)).alias("period_start")
        rankings = top_urls.select(
            TICK,
            start_time,
            "rank",
            F.col("entity").alias("url"),
            "total_requests",
            "error_rate",
        )
        upsert_by_day(rankings, self.output, delivery.touched)

    def result(self) -> DataFrame:
        """Return the current rankings for each period."""
        return read_or_empty(self.spark, self.output, self.schema)

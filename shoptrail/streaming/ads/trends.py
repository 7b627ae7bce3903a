"""Per-minute ad-click trends by event time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, greatest, lead, lit

from shoptrail.functions.conditions import within
from shoptrail.functions.times import (
    HOUR,
    MINUTE,
    to_fractional_epoch_seconds,
    minute_key,
    to_period_index,
    period_start,
    to_epoch_seconds,
)
from shoptrail.jobs import job
from shoptrail.operators.combining import make_sum_combiner
from shoptrail.sources.ad_clicks import valid_clicks
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.replay import DEFAULT_BATCHES, ad_click_replay_source, replay
from shoptrail.streaming.sliding import SlidingJob

WINDOW_MINUTES = HOUR // MINUTE

_MINUTE_COUNTS_SCHEMA = "adid bigint, minute bigint, click_count bigint"


def _count_clicks_per_minute(clicks: DataFrame) -> DataFrame:
    grouped_clicks = clicks.groupBy(
        "adid", to_period_index(col("second"), MINUTE).alias("minute")
    )
    return grouped_clicks.agg(count("*").alias("click_count"))


class LastHourTrend(StreamJob):
    """Counts clicks per ad and minute over the hour ending at the latest arrival time.

    Minutes older than the window are evicted. Future minutes, caused by clock skew, are stored but
    excluded from the result until the window reaches them.
    """

    inputs = ("ad_click_log",)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.trend = self.table("trend", _MINUTE_COUNTS_SCHEMA)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        previous_minute = self.trend.notes(before=batch_id).get("now")
        batch_max_minute = to_period_index(
            to_epoch_seconds(F.max("arrived_at")), MINUTE
        )
        (current_minute,) = batch.agg(
            greatest(batch_max_minute, lit(previous_minute))
        ).first()
        all_counts = self.trend.read(before=batch_id).unionByName(
            _count_clicks_per_minute(valid_clicks(batch))
        )
        recent_counts = all_counts.filter(
            col("minute") > lit(current_minute) - WINDOW_MINUTES
        )
        self.trend.replace(
            batch_id,
            make_sum_combiner("click_count")(recent_counts),
            now=current_minute,
        )

    def result(self) -> DataFrame:
        window_counts = self.trend.read().filter(
            col("minute") <= lit(self.trend.notes().get("now"))
        )
        return window_counts.select(
            "adid",
            minute_key(col("minute") * MINUTE).alias("minute_key"),
            "click_count",
        )


class SlidingHourCounts(SlidingJob):
    """Counts clicks per ad over one-hour windows that slide every minute.

    A click is dropped if it arrives more than ``max_delay`` seconds after its event time. Lateness is checked
    per row rather than with a watermark, so batch boundaries and other rows' clock skew don't affect it.
    Only per-minute counts are stored, which is a sixtieth of the windowed data volume.
    """

    inputs = ("ad_click_log",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        max_delay: int = 10 * MINUTE,
    ):
        super().__init__(
            spark,
            folder,
            WINDOW_MINUTES,
            "adid bigint, click_count bigint",
            make_sum_combiner("click_count"),
        )
        self.max_delay = max_delay

    def transform(self, messages: DataFrame) -> DataFrame:
        delay_ms = to_fractional_epoch_seconds(col("arrived_at")) * 1000 - col(
            "click_ms"
        )
        on_time_clicks = valid_clicks(messages).filter(
            delay_ms <= self.max_delay * 1000
        )
        return on_time_clicks.select(
            "adid", to_period_index(col("second"), MINUTE).alias("step_no")
        )

    def step_counts(self, batch: DataFrame) -> DataFrame:
        return batch.groupBy("step_no", "adid").agg(count("*").alias("click_count"))

    def windows(self, steps: DataFrame, end_range: tuple[int, int] | None) -> DataFrame:
        # Add each minute's count at the next window end and subtract it an hour later. The running sum
        # of these deltas is the ad's window count, which is constant between consecutive deltas.
        stack_args = (
            f"step_no + 1, click_count, step_no + {WINDOW_MINUTES + 1}, -click_count"
        )
        deltas = steps.selectExpr("adid", f"stack(2, {stack_args}) AS (edge, change)")
        window_spec = Window.partitionBy("adid").orderBy("edge")
        running_counts = deltas.select(
            "adid",
            "edge",
            lead("edge").over(window_spec).alias("next_edge"),
            F.sum("change").over(window_spec).alias("click_count"),
        )
        windows = running_counts.filter(
            "click_count > 0 AND next_edge > edge"
        ).withColumn("end", explode(expr("sequence(edge, next_edge - 1)")))
        windows_in_range = windows.filter(within(col("end"), end_range))
        return windows_in_range.select(
            "adid", period_start(col("end"), MINUTE).alias("window_end"), "click_count"
        )


@job
def ad_last_hour_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Count clicks per ad and minute over the most recent hour."""
    return replay(
        LastHourTrend(spark), ad_click_replay_source(data_dir), batches=batches
    )


@job
def ad_sliding_hour_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Count clicks per ad over a one-hour window sliding every minute, dropping clicks over ten minutes late."""
    return replay(
        SlidingHourCounts(spark), ad_click_replay_source(data_dir), batches=batches
    )

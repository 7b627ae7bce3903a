"""Word counts per arrival-time window. Windows start at every multiple of their step since the Unix epoch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, timestamp_seconds, window

from shoptrail.functions.conditions import within
from shoptrail.functions.times import to_period_index, period_start, to_epoch_seconds
from shoptrail.jobs import job
from shoptrail.operators.combining import make_sum_combiner
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.replay import (
    DEFAULT_BATCHES,
    topic_replay_source,
    replay,
    replay_in_order,
)
from shoptrail.streaming.sliding import SlidingJob
from shoptrail.streaming.words.totals import WORD_COUNTS, count_line_words


class WindowedWordCount(SlidingJob):
    """Counts words in windows of ``length`` seconds that slide every ``step`` seconds. Late lines are never dropped."""

    inputs = ("stream_lines",)
    topic = "words"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        length: int = 5,
        step: int = 5,
    ):
        if length % step:
            raise ValueError("A window's length must be a multiple of its step.")
        super().__init__(
            spark, folder, length // step, WORD_COUNTS, make_sum_combiner("word_count")
        )
        self.step = step

    def transform(self, lines: DataFrame) -> DataFrame:
        return lines.select(
            to_period_index(to_epoch_seconds(col("arrived_at")), self.step).alias(
                "step_no"
            ),
            "raw_line",
        )

    def step_counts(self, batch: DataFrame) -> DataFrame:
        return count_line_words(batch, "step_no")

    def windows(self, steps: DataFrame, end_range: tuple[int, int] | None) -> DataFrame:
        window_ends = array(
            *(col("step_no") + offset + 1 for offset in range(self.window_steps))
        )
        end = col("end")
        partial_counts = steps.select(
            explode(window_ends).alias("end"), "word", "word_count"
        ).filter(within(end, end_range))
        return make_sum_combiner("word_count")(partial_counts).select(
            period_start(end - self.window_steps, self.step).alias("window_start"),
            period_start(end, self.step).alias("window_end"),
            "word",
            "word_count",
        )


class ClosedWindowWordCount(StreamJob):
    """Emits each sliding window's word counts once, when it closes, for consumers that can't handle updates.

    A window closes when lines arrive ``max_disorder`` after its end. The watermark then evicts it from
    Spark's state store, and any late lines for it are dropped.
    """

    inputs = ("stream_lines",)
    topic = "words"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        length: str = "9 seconds",
        step: str = "3 seconds",
        max_disorder: str = "1 minute",
    ):
        super().__init__(spark, folder)
        self.window = window("arrival", length, step)
        self.max_disorder = max_disorder
        self.windows = self.table(
            "windows", f"window_start timestamp, window_end timestamp, {WORD_COUNTS}"
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        timestamped = lines.select(
            timestamp_seconds(to_epoch_seconds(col("arrived_at"))).alias("arrival"),
            "raw_line",
        )
        counts = count_line_words(
            timestamped.withWatermark("arrival", self.max_disorder), self.window
        )
        return counts.selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "word",
            "word_count",
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.append(batch_id, batch)

    def result(self) -> DataFrame:
        return self.windows.read()


@job
def word_count_interval_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Count words in five-second tumbling windows of arrival time."""
    windows = replay(
        WindowedWordCount(spark, length=5, step=5),
        topic_replay_source(data_dir, "words"),
        batches=batches,
    )
    return windows.withColumnRenamed("window_start", "interval_start").drop(
        "window_end"
    )


@job
def word_count_sliding_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Count words in nine-second windows that slide every three seconds, including windows that are still open."""
    return replay(
        WindowedWordCount(spark, length=9, step=3),
        topic_replay_source(data_dir, "words"),
        batches=batches,
    )


@job
def word_count_watermark_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Return the final word counts of the nine-second windows closed by a one-minute watermark."""
    return replay_in_order(
        ClosedWindowWordCount(spark),
        topic_replay_source(data_dir, "words"),
        batches=batches,
    )

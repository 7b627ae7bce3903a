"""Monitoring jobs for a stream of text lines."""

import sys
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, col, desc, lit

from shoptrail.functions.text import split_on_spaces
from shoptrail.functions.times import to_period_index, to_epoch_seconds
from shoptrail.jobs import job
from shoptrail.operators.combining import make_sum_combiner
from shoptrail.operators.frequent import prune_counts
from shoptrail.operators.ranking import top_rows_per_group
from shoptrail.sources.tables import SCHEMAS
from shoptrail.streaming.feeds import read_stream
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.replay import DEFAULT_BATCHES, topic_replay_source, replay
from shoptrail.streaming.words.totals import WORD_COUNTS, count_line_words
from shoptrail.workspace import cached

LIVE_BATCH_SECONDS = 5


class FrequentWords(StreamJob):
    """Finds heavy hitters: every word that makes up at least ``share`` of the stream.

    The summary's size depends only on ``share``. Counts are never overestimated, and are underestimated by at most
    ``share / 4`` of the total word count.
    """

    inputs = ("stream_lines",)
    topic = "words"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, share: float = 0.002
    ):
        super().__init__(spark, folder)
        self.share = share
        self.capacity = round(4 / share)
        self.summary = self.table("summary", WORD_COUNTS, combine=self._merged)

    def _merged(self, counts: DataFrame) -> DataFrame:
        return prune_counts(
            make_sum_combiner("word_count")(counts), "word", "word_count", self.capacity
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        (batch_total,) = batch.agg(
            F.sum(array_size(array_remove(split_on_spaces(col("raw_line")), "")))
        ).first()
        total = self.summary.notes(before=batch_id).get("total_words", 0) + (
            batch_total or 0
        )
        self.summary.upsert(batch_id, count_line_words(batch), total_words=total)

    def result(self) -> DataFrame:
        total = self.summary.notes().get("total_words", 0)
        max_error = total / (self.capacity + 1)
        frequent = self.summary.read().filter(
            col("word_count") >= self.share * total - max_error
        )
        return frequent.selectExpr(
            "word", "word_count AS estimated_count", f"{total}L AS total_words"
        )


class PrintedWordCount(StreamJob):
    """Counts words per batch, stores the counts, and prints the top ``shown`` words.

    Set ``recorded_every`` when replaying recorded lines to batch them by arrival intervals of that many seconds. The
    interval index becomes the batch id, and an interval that spans several micro-batches is printed in parts.
    """

    inputs = ("stream_lines",)
    topic = "words"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        shown: int = 10,
        recorded_every: int | None = None,
    ):
        super().__init__(spark, folder)
        self.shown = shown
        self.recorded_every = recorded_every
        self.counts = self.table(
            "counts",
            f"batch_id bigint, {WORD_COUNTS}",
            combine=make_sum_combiner("word_count"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_id_col = lit(batch_id)
        if self.recorded_every:
            batch_id_col = to_period_index(
                to_epoch_seconds(col("arrived_at")), self.recorded_every
            )
        with cached(
            count_line_words(batch.withColumn("batch_id", batch_id_col), "batch_id")
        ) as counts:
            self.counts.append(batch_id, counts)
            top_words = top_rows_per_group(
                counts, ["batch_id"], [desc("word_count"), "word"], self.shown
            )
            for batch_key, rows in groupby(
                top_words.orderBy("batch_id", "place").toLocalIterator(),
                itemgetter("batch_id"),
            ):
                print(
                    f"Batch {batch_key}:",
                    *(f" {row.word_count} {row.word!r}" for row in rows),
                    file=sys.stderr,
                )

    def result(self) -> DataFrame:
        return self.counts.read_combined()


@job
def frequent_words_approx(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Find the words that make up at least 0.2% of the stream, using state that doesn't grow with the vocabulary."""
    return replay(
        FrequentWords(spark), topic_replay_source(data_dir, "words"), batches=batches
    )


@job
def word_count_live_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count and print the words of every five-second batch of a line stream.

    If ``feed`` is given (a folder, ``socket://host:port`` or ``kafka://servers/topic``), the job runs until it is
    stopped. Otherwise it replays the recorded topic in five-second arrival intervals.
    """
    if feed is None:
        counter = PrintedWordCount(spark, recorded_every=LIVE_BATCH_SECONDS)
        return replay(counter, topic_replay_source(data_dir, "words"), batches=batches)
    counter = PrintedWordCount(spark)
    counter.run(
        read_stream(spark, feed, SCHEMAS["stream_lines"]),
        every=f"{LIVE_BATCH_SECONDS} seconds",
    )
    return counter.result()

"""Trending words: those whose counts are increasing fastest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from shoptrail.functions.times import to_period_index, period_start
from shoptrail.jobs import job
from shoptrail.operators.combining import make_sum_combiner
from shoptrail.operators.joins import join_dimension
from shoptrail.operators.partitions import partitions_for_rows
from shoptrail.operators.ranking import top_rows_per_group
from shoptrail.sources.stored_table import partition_by_period
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.replay import DEFAULT_BATCHES, topic_replay_source, replay
from shoptrail.streaming.sliding import STEPS_PER_PARTITION, read_step_range
from shoptrail.streaming.words.windows import WindowedWordCount
from shoptrail.workspace import cached

_TOP_WORDS_SCHEMA = (
    "end bigint, place int, word string, word_count bigint, previous_count bigint"
)
# Length of a chunk of windows, as a multiple of the lookback (``reach``). Large enough that few steps affect two chunks.
_LOOKBACKS_PER_CHUNK = 32


class TrendingWords(StreamJob):
    """Ranks the top ``count`` words per sliding window by their increase over the preceding period of equal length.

    Each batch updates the per-step counts, re-ranks the affected windows, and overwrites their previous rows.
    Late lines are never dropped.
    """

    inputs = ("stream_lines",)
    topic = "words"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        length: int = 9,
        step: int = 3,
        count: int = 10,
    ):
        super().__init__(spark, folder)
        self.count = count
        self.counter = WindowedWordCount(spark, self.folder, length=length, step=step)
        self.reach = 2 * self.counter.window_steps
        self.leaders = self.table(
            "leaders",
            _TOP_WORDS_SCHEMA,
            slicing=partition_by_period(col("end"), STEPS_PER_PARTITION),
        )

    def transform(self, lines: DataFrame) -> DataFrame:
        return self.counter.transform(lines)

    def _with_window_ends(self, steps: DataFrame) -> DataFrame:
        """Explode each row by the ``end`` of every window whose current or comparison period contains its step."""
        return steps.withColumn(
            "end", explode(expr(f"sequence(step_no + 1, step_no + {self.reach})"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.counter.store(batch, batch_id)
        steps = self.counter.steps
        with cached(
            self._with_window_ends(batch.select("step_no").distinct())
            .select("end")
            .distinct()
        ) as changed:
            required_steps = changed.selectExpr(
                f"explode(sequence(end - {self.reach}, end)) AS step_no"
            )
            partitions, first, last = required_steps.agg(
                steps.slices_aggregate(), F.min("step_no"), F.max("step_no")
            ).first()
            if partitions:
                step_counts = steps.read(partitions).filter(
                    col("step_no").between(first, last)
                )
                # Windows adjacent to the changed ones have incomplete counts here, so discard their rankings.
                ranked = self._ranked(
                    self._dealt(step_counts, required_steps.distinct())
                ).join(changed, "end", "left_semi")
                unchanged = self.leaders.read(partitions, before=batch_id).join(
                    changed, "end", "left_anti"
                )
                self.leaders.replace(
                    batch_id, unchanged.unionByName(ranked), partitions
                )

    def _stretch_of(self, end: Column) -> Column:
        return to_period_index(end, _LOOKBACKS_PER_CHUNK * self.reach)

    def _dealt(self, steps: DataFrame, required_steps: DataFrame) -> DataFrame:
        """Range-partition the counts of the required steps by window chunk (``stretch``) and word.

        The counts can then be exploded into windows and summed without another shuffle. Range partitioning keeps a
        small chunk in one task, which outputs only its top words, and splits a large chunk by word.
        """
        step_sizes = (
            steps.groupBy("step_no")
            .count()
            .join(required_steps.withColumn("needed", lit(True)), "step_no", "left")
        )
        total_rows, required_rows = step_sizes.selectExpr(
            "sum(count)", "sum(if(needed, count, 0))"
        ).first()
        if required_rows != total_rows:
            steps = join_dimension(steps, required_steps, "step_no", "left_semi")
        chunks = sequence(
            *(self._stretch_of(col("step_no") + offset) for offset in (1, self.reach))
        )
        num_partitions = partitions_for_rows(
            self.spark, (required_rows or 0) * self.reach
        )
        return steps.withColumn("stretch", explode(chunks)).repartitionByRange(
            num_partitions, "stretch", "word"
        )

    def _ranked(self, partitioned_counts: DataFrame) -> DataFrame:
        current_count_sql = (
            f"if(end - step_no <= {self.counter.window_steps}, word_count, 0)"
        )
        exploded = self._with_window_ends(partitioned_counts).filter(
            self._stretch_of(col("end")) == col("stretch")
        )
        partial_counts = exploded.selectExpr(
            "stretch",
            "end",
            "word",
            f"{current_count_sql} AS word_count",
            f"word_count - {current_count_sql} AS previous_count",
        )
        trending = (
            make_sum_combiner("word_count", "previous_count")(partial_counts)
            .filter("word_count > previous_count")
            .drop("stretch")
        )
        return top_rows_per_group(
            trending, ["end"], [expr("previous_count - word_count"), "word"], self.count
        )

    def _published(self, top_words: DataFrame) -> DataFrame:
        return top_words.select(
            period_start(col("end"), self.counter.step).alias("window_end"),
            *top_words.columns[1:],
        )

    def latest_windows(self, count: int = 1) -> DataFrame:
        """Return the last ``count`` windows, up to the one that ends with the latest step seen.

        Only the partitions containing those windows are read.
        """
        latest = self.counter.steps.notes().get("latest", 0)
        return self._published(
            read_step_range(self.leaders, "end", latest + 2 - count, latest + 1)
        )

    def result(self) -> DataFrame:
        return self._published(self.leaders.read())


@job
def trending_words_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Find the top ten trending words in nine-second windows that slide every three seconds."""
    return replay(
        TrendingWords(spark), topic_replay_source(data_dir, "words"), batches=batches
    )

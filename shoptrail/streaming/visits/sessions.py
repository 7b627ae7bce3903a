"""Incremental aggregation of actions into sessions and visits. Late actions are never dropped."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from shoptrail.functions.buckets import TASK_BUCKETS, Buckets
from shoptrail.functions.times import MINUTE
from shoptrail.jobs import job
from shoptrail.operators.combining import make_sum_combiner
from shoptrail.operators.sequences import activity_spans, merge_spans
from shoptrail.plans.sessions.rollup import aggregate_sessions
from shoptrail.sources.actions import SESSION_KEY, parse_action_times
from shoptrail.sources.stored_table import partition_by_week
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.replay import DEFAULT_BATCHES, action_replay_source, replay

# (measure, label) for every bucket of both measures, in ascending order within each measure.
_BUCKET_LABELS = [
    (buckets.measure, label) for buckets in TASK_BUCKETS for label in buckets.lowest
]


def _bucket_index_range(buckets: Buckets) -> Column:
    """Return the indexes of a measure's lowest bucket (``bottom``) and the session's current bucket (``top``)."""
    first_index = [measure for measure, _ in _BUCKET_LABELS].index(buckets.measure)
    buckets_reached = sum(
        (col(f"{buckets.measure}_length") >= lower_bound).cast("int")
        for lower_bound in buckets.lowest.values()
    )
    return struct(
        lit(first_index).alias("bottom"),
        (buckets_reached + first_index - 1).alias("top"),
    )


class SessionBuckets(StreamJob):
    """Counts the sessions in each visit-length and step-length bucket.

    A session can only move to a higher bucket as it grows. Spark's state store holds the sessions and the bucket
    indexes (``rung``) emitted for each, so a batch sees only new (session, bucket) pairs. A new session emits just
    its current bucket. An updated session emits every bucket up to its current one, and is subtracted from the
    highest of those that it had already emitted.
    """

    inputs = ("user_visit_action",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.distribution = self.table(
            "distribution",
            "measure string, bucket string, session_count bigint",
            combine=make_sum_combiner("session_count"),
        )

    def transform(self, actions: DataFrame) -> DataFrame:
        # In a streaming query, current_timestamp() is the batch start time, so it identifies the batch.
        timestamped = actions.withColumn("batch_time", current_timestamp())
        sessions = aggregate_sessions(
            timestamped, (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        bucket_ranges = sessions.select(
            *SESSION_KEY,
            "is_new",
            inline(array(*map(_bucket_index_range, TASK_BUCKETS))),
        )
        session_buckets = bucket_ranges.withColumn(
            "rung", explode(expr("sequence(if(is_new, top, bottom), top)"))
        )
        return session_buckets.drop("bottom").dropDuplicates([*SESSION_KEY, "rung"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        # New sessions have no previous bucket to decrement, so null their keys to aggregate them before the shuffle.
        updated_session_keys = [when(~col("is_new"), col(name)) for name in SESSION_KEY]
        transitions = batch.groupBy(*updated_session_keys, "is_new", "top").agg(
            expr("count_if(rung = top) AS count"),
            expr("bit_or(shiftleft(1, rung)) AS fresh"),
        )
        previous_bucket_sql = "if(is_new, NULL, array_max(filter(sequence(0, top), rung -> bit_get(fresh, rung) = 0)))"
        deltas = transitions.selectExpr(
            f"stack(2, top, count, {previous_bucket_sql}, -count) AS (rung, session_count)"
        )
        measure, bucket = (
            lit(list(values))[col("rung")] for values in zip(*_BUCKET_LABELS)
        )
        labeled_deltas = deltas.filter("rung IS NOT NULL").withColumns(
            {"measure": measure, "bucket": bucket}
        )
        self.distribution.upsert(batch_id, labeled_deltas)

    def result(self) -> DataFrame:
        return self.distribution.read().filter("session_count > 0")


class GapVisits(StreamJob):
    """Sessionizes each user's actions into visits, starting a new visit after ``gap`` seconds of inactivity.

    Each batch appends the visits found in its own rows. Visits are merged across batches on read, and permanently
    during compaction, so a late action can bridge two visits.
    """

    inputs = ("user_visit_action",)

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, gap: int = 30 * MINUTE
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.visits = self.table(
            "visits",
            "user_id bigint, first_second bigint, last_second bigint, step_length bigint",
            combine=self._merged,
            slicing=partition_by_week(col("first_second")),
        )

    def _merged(self, spans: DataFrame) -> DataFrame:
        return merge_spans(spans, ["user_id"], self.gap)

    def transform(self, actions: DataFrame) -> DataFrame:
        return parse_action_times(actions).select("user_id", "second")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.visits.append(
            batch_id, self._merged(activity_spans(batch, ["user_id"], self.gap))
        )

    def result(self) -> DataFrame:
        return self.visits.read_combined().selectExpr(
            "user_id",
            "timestamp_seconds(first_second) AS start_time",
            "timestamp_seconds(last_second) AS end_time",
            "step_length",
        )


@job
def session_buckets_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Incrementally compute the distribution of sessions by visit length and step length."""
    return replay(
        SessionBuckets(spark),
        action_replay_source(data_dir, "session_id"),
        batches=batches,
    )


@job
def user_visits_gap_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Sessionize actions into visits using a 30-minute inactivity gap instead of session ids."""
    return replay(GapVisits(spark), action_replay_source(data_dir), batches=batches)

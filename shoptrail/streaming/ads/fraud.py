"""Click-fraud detection: a user who exceeds the daily click limit on any one ad is permanently blacklisted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from shoptrail.functions.times import DAY, to_fractional_epoch_seconds
from shoptrail.jobs import job
from shoptrail.operators.combining import make_sum_combiner
from shoptrail.operators.joins import join_dimension
from shoptrail.operators.ranking import top_rows_per_group
from shoptrail.sources.ad_clicks import DAILY_CLICK_LIMIT, valid_clicks
from shoptrail.sources.stored_table import partition_by_column, partition_by_period
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.replay import (
    DEFAULT_BATCHES,
    ad_click_replay_source,
    replay,
    replay_in_order,
)
from shoptrail.workspace import cached

_CLICK_COUNT_KEY = ["click_date", "user_id", "adid"]
_CLICK_COUNT_KEY_SCHEMA = "click_date date, user_id bigint, adid bigint"
_POSITION_TYPE = "struct<arrival_us: bigint, msg_id: bigint>"
_MICROSECONDS_PER_SECOND = 1_000_000
_MIN_ARRIVAL_US = -(1 << 62)

_sum_click_counts = make_sum_combiner("accepted_clicks", "blocked_clicks")


class Blacklist(StreamJob):
    """Builds the blacklist incrementally, ignoring clicks from users who are already blacklisted.

    The state store holds click counts per day, user and ad, and each batch receives only the counts it updated.
    """

    inputs = ("ad_click_log",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        limit: int = DAILY_CLICK_LIMIT,
    ):
        super().__init__(spark, folder)
        self.limit = limit
        self.offences = self.table(
            "blacklist", f"{_CLICK_COUNT_KEY_SCHEMA}, count bigint"
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return (
            valid_clicks(messages)
            .groupBy(_CLICK_COUNT_KEY)
            .count()
            .filter(col("count") > self.limit)
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.offences.append(
            batch_id,
            batch.join(self.offences.read(before=batch_id), "user_id", "left_anti"),
        )

    def result(self) -> DataFrame:
        return self.offences.read().select("user_id").distinct()


class AcceptedClicks(StreamJob):
    """Counts accepted and blocked clicks, with blacklisting taking effect from the user's next click.

    Clicks are ordered by ``position``: arrival time (nulls first), then message ID. A user's clicks are blocked
    after the one that exceeded the limit. Batches may arrive out of order: each message is stored and counted
    once, and if a late click moves a user's blacklisting to an earlier position, the affected clicks are
    reclassified.

    The state store holds click counts per day, user and ad, so a batch only needs the stored clicks that sort
    after its earliest click. There are none when batches arrive in order.
    """

    inputs = ("ad_click_log",)
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        limit: int = DAILY_CLICK_LIMIT,
    ):
        super().__init__(spark, folder)
        self.limit = limit
        by_arrival_day = partition_by_period(
            col("position.arrival_us"), DAY * _MICROSECONDS_PER_SECOND
        )
        self.clicks = self.table(
            "clicks",
            f"{_CLICK_COUNT_KEY_SCHEMA}, position {_POSITION_TYPE}",
            slicing=by_arrival_day,
        )
        self.listings = self.table(
            "blacklist", f"user_id bigint, listed_at {_POSITION_TYPE}, batch_id bigint"
        )
        self.totals = self.table(
            "totals",
            "click_date date, adid bigint, accepted_clicks bigint, blocked_clicks bigint",
            combine=_sum_click_counts,
            slicing=partition_by_column("click_date"),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        """Emit a ``position`` row for each new click and a ``tally`` row for each updated count over the limit."""
        arrival_us = coalesce(
            to_fractional_epoch_seconds(col("arrived_at")) * _MICROSECONDS_PER_SECOND,
            lit(_MIN_ARRIVAL_US),
        )
        position = struct(arrival_us, "msg_id").cast(_POSITION_TYPE)
        clicks = valid_clicks(messages).select(
            "msg_id", *_CLICK_COUNT_KEY, position.alias("position")
        )
        clicks = clicks.dropDuplicates(["msg_id"]).drop("msg_id")
        counts = clicks.groupBy(_CLICK_COUNT_KEY).agg(count("*").alias("tally"))
        return clicks.unionByName(
            counts.filter(col("tally") > self.limit), allowMissingColumns=True
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as df:
            clicks = df.filter("tally IS NULL").drop("tally")
            counts = df.filter("tally > 0").drop("position")
            min_arrival_us, partitions = clicks.agg(
                F.min("position.arrival_us"), self.clicks.slices_aggregate()
            ).first()
            if not partitions:
                return
            stored_clicks = self._stored_since(
                min_arrival_us, min(map(int, partitions)), batch_id
            )
            recent_clicks = clicks.withColumn("is_new", lit(True)).unionByName(
                stored_clicks.withColumn("is_new", lit(False))
            )
            self.clicks.append(batch_id, clicks.hint("rebalance"))
            self.listings.append(
                batch_id, self._new_listings(recent_clicks, counts, batch_id)
            )
            with cached(self._changes(recent_clicks, batch_id)) as deltas:
                self.totals.upsert(batch_id, deltas)

    def _stored_since(
        self, arrival_us: int, first_day: int, batch_id: int
    ) -> DataFrame:
        """Read earlier batches' clicks from ``arrival_us`` onward. Parquet statistics prune that day's older files."""
        partitions = {day for day in self.clicks.slices() if int(day) >= first_day}
        return self.clicks.read(partitions, before=batch_id).filter(
            col("position.arrival_us") >= arrival_us
        )

    def _new_listings(
        self, recent_clicks: DataFrame, counts: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return blacklist entries for users who first exceed the limit, or now exceed it at an earlier position."""
        # A key's other clicks all precede the recent ones, so subtract them from the limit to get the remaining quota.
        joined_counts = counts.join(
            recent_clicks.groupBy(_CLICK_COUNT_KEY).count(), _CLICK_COUNT_KEY
        )
        quotas = joined_counts.selectExpr(
            *_CLICK_COUNT_KEY, f"{self.limit} - (tally - count) AS allowed"
        ).filter("allowed >= 0")
        earliest_clicks = top_rows_per_group(
            recent_clicks, _CLICK_COUNT_KEY, ["position"], self.limit + 1
        )
        first_over_limit = earliest_clicks.join(quotas, _CLICK_COUNT_KEY).filter(
            "place = allowed + 1"
        )
        candidates = first_over_limit.select(
            "user_id",
            col("position").alias("listed_at"),
            lit(batch_id).alias("batch_id"),
        )
        all_entries = candidates.unionByName(self.listings.read(before=batch_id))
        earliest_entries = all_entries.groupBy("user_id").agg(
            F.min(struct("listed_at", "batch_id")).alias("first")
        )
        return earliest_entries.select("user_id", "first.*").filter(
            col("batch_id") == batch_id
        )

    def _changes(self, recent_clicks: DataFrame, batch_id: int) -> DataFrame:
        """Compute deltas to the totals from new clicks and from earlier clicks reclassified as blocked."""
        blacklist = (
            self.listings.read()
            .groupBy("user_id")
            .agg(
                F.min("listed_at").alias("listed_at"),
                F.min(when(col("batch_id") < batch_id, col("listed_at"))).alias(
                    "was_listed_at"
                ),
            )
        )
        blocked_delta = "if(position > listed_at, 1, 0) - if(NOT is_new AND position > was_listed_at, 1, 0)"
        deltas = join_dimension(recent_clicks, blacklist, "user_id", "left").selectExpr(
            "click_date",
            "adid",
            f"int(is_new) - ({blocked_delta}) AS accepted_clicks",
            f"{blocked_delta} AS blocked_clicks",
        )
        return _sum_click_counts(
            deltas.filter("accepted_clicks != 0 OR blocked_clicks != 0")
        )

    def result(self) -> DataFrame:
        return self.totals.read()


@job
def ad_blacklist_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain a blacklist of users who click the same ad more than twenty times in one day."""
    return replay(Blacklist(spark), ad_click_replay_source(data_dir), batches=batches)


@job
def ad_accepted_clicks_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Count accepted and blocked clicks per day and ad, updating the blacklist as the stream runs."""
    return replay_in_order(
        AcceptedClicks(spark),
        ad_click_replay_source(data_dir, "msg_id"),
        batches=batches,
    )

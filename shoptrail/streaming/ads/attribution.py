"""Conversion attribution: joins the ad-click stream to payments in the visit stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    isnotnull,
    timestamp_seconds,
)

from shoptrail.functions.times import DAY, HOUR, WEEK, to_period_index
from shoptrail.jobs import job
from shoptrail.operators.combining import make_combiner
from shoptrail.operators.joins import join_dimension
from shoptrail.operators.sequences import with_next_event
from shoptrail.sources.actions import behaviour_conditions, parse_action_times
from shoptrail.sources.ad_clicks import valid_clicks
from shoptrail.sources.stored_table import partition_by_period
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.replay import (
    DEFAULT_BATCHES,
    action_replay_source,
    ad_click_replay_source,
    replay,
)
from shoptrail.workspace import cached

# Payments have a null msg_id. A click's second is rounded up to the earliest at which a payment can follow it.
_EVENTS_SCHEMA = (
    "user_id bigint, second bigint, msg_id bigint, adid bigint, click_ms bigint"
)
_CONVERSIONS_SCHEMA = (
    "msg_id bigint, adid bigint, user_id bigint, first_pay_time timestamp"
)


class PaymentAttribution(StreamJob):
    """Finds ad clicks whose user pays in the next ``within`` seconds, however late either event arrives.

    A stream-stream join would need a watermark to bound its state, and would pair every click of a highly
    active user with every payment. Instead, both event types are stored in one table. Each batch runs an as-of
    join between the payments in range and its own clicks, plus any earlier clicks that its payments could match.
    """

    inputs = ("ad_click_log", "user_visit_action")

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, within: int = HOUR
    ):
        if not 0 < within <= WEEK:
            raise ValueError("Payments can be attributed for up to a week.")
        super().__init__(spark, folder)
        self.within = within
        self.events = self.table(
            "events",
            _EVENTS_SCHEMA,
            slicing=partition_by_period(col("second"), max(within, DAY)),
        )
        self.conversions = self.table(
            "conversions",
            _CONVERSIONS_SCHEMA,
            combine=make_combiner(first_pay_time=F.min),
        )

    def transform(self, messages: DataFrame, actions: DataFrame) -> DataFrame:
        clicks = valid_clicks(messages).select("user_id", "msg_id", "adid", "click_ms")
        clicks = clicks.withColumn("second", ceil(col("click_ms") / 1000))
        payments = parse_action_times(
            actions.filter(behaviour_conditions()["pay"])
        ).select("user_id", "second")
        return clicks.unionByName(payments, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.events.append(batch_id, batch)
        shifted = self._shifted(batch, -1, 0, 1)
        partitions, start, end = shifted.agg(
            self.events.slices_aggregate(), F.min("second"), F.max("second")
        ).first()
        is_click = isnotnull("msg_id")
        in_range = col("second").between(start, end)
        payments_in_range = self.events.read(partitions).filter(in_range & ~is_click)
        payments = join_dimension(
            payments_in_range,
            batch.select("user_id").distinct(),
            "user_id",
            "left_semi",
        )
        earlier_clicks = self.events.read(partitions, before=batch_id).filter(
            in_range & is_click
        )
        clicks_to_reprocess = self._preceding(earlier_clicks, batch.filter(~is_click))
        with cached(batch.filter(is_click).unionByName(clicks_to_reprocess)) as clicks:
            self.conversions.append(batch_id, self._converted(clicks, payments))

    def _shifted(self, events: DataFrame, *offsets: int) -> DataFrame:
        """Explode each event into one row per offset, shifted by ``offset * within`` seconds."""
        shifted_seconds = (col("second") + offset * self.within for offset in offsets)
        return events.withColumn("second", explode(array(*shifted_seconds)))

    def _preceding(self, clicks: DataFrame, payments: DataFrame) -> DataFrame:
        """Return the clicks whose user has a payment in the same or the next ``within``-second period."""
        period = to_period_index(col("second"), self.within).alias("period")
        candidate_periods = (
            self._shifted(payments, -1, 0).select("user_id", period).distinct()
        )
        return join_dimension(
            clicks.select("*", period),
            candidate_periods,
            ["user_id", "period"],
            "left_semi",
        ).drop("period")

    def _converted(self, clicks: DataFrame, payments: DataFrame) -> DataFrame:
        with_next_payment = with_next_event(clicks, payments, "user_id", self.within)
        conversions = with_next_payment.filter(
            f"event_second * 1000 - click_ms <= {self.within * 1000}"
        )
        return conversions.withColumn(
            "first_pay_time", timestamp_seconds("event_second")
        )

    def result(self) -> DataFrame:
        return self.conversions.read_combined()


@job
def ad_payment_attribution_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Find ad clicks followed by a payment from the same user within an hour, with the first payment's time."""
    clicks = ad_click_replay_source(data_dir, "msg_id")
    actions = action_replay_source(data_dir, "pay_product_ids")
    return replay(PaymentAttribution(spark), clicks, actions, batches=batches)

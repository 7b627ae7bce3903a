"""Running totals of valid ad clicks. Duplicate and late messages are counted, and no blacklist is applied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, hll_sketch_estimate, lit, max_by

from shoptrail.functions.sketches import distinct_sketch
from shoptrail.jobs import job
from shoptrail.operators.combining import make_combiner, make_sum_combiner
from shoptrail.operators.ranking import top_rows_per_group
from shoptrail.sources.ad_clicks import location_or_unknown, valid_clicks
from shoptrail.sources.stored_table import partition_by_column
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.replay import DEFAULT_BATCHES, ad_click_replay_source, replay
from shoptrail.workspace import cached


class CityCounts(StreamJob):
    """Counts clicks per day, province, city and ad. Each batch rewrites only the affected date partitions."""

    inputs = ("ad_click_log",)

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.totals = self.table(
            "totals",
            "click_date date, province string, city string, adid bigint, click_count bigint",
            combine=make_sum_combiner("click_count"),
            slicing=partition_by_column("click_date"),
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return valid_clicks(messages).select(
            "click_date",
            location_or_unknown("province"),
            location_or_unknown("city"),
            "adid",
            lit(1).alias("click_count"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.upsert(batch_id, batch)

    def result(self) -> DataFrame:
        return self.totals.read()


class ProvinceTopAds(StreamJob):
    """Ranks the most clicked ads per province and day.

    The state store holds the counts, and only updated ones are emitted. Counts never decrease, so an ad can't enter
    the top N unless its count changed. Affected days are therefore re-ranked from the stored top N and the updates.
    """

    inputs = ("ad_click_log",)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, count: int = 3
    ):
        super().__init__(spark, folder)
        self.count = count
        self.lists = self.table(
            "lists",
            "click_date date, province string, place int, adid bigint, click_count bigint",
            combine=self._ranked,
            slicing=partition_by_column("click_date"),
        )

    def _ranked(self, counts: DataFrame) -> DataFrame:
        latest_counts = make_combiner(click_count=F.max)(counts.drop("place"))
        return top_rows_per_group(
            latest_counts,
            ["click_date", "province"],
            [desc("click_count"), "adid"],
            self.count,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        grouped_clicks = valid_clicks(messages).groupBy(
            "click_date", location_or_unknown("province"), "adid"
        )
        return grouped_clicks.agg(F.count("*").alias("click_count"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch.withColumn("place", lit(None))) as updates:
            self.lists.upsert(batch_id, updates)

    def result(self) -> DataFrame:
        return self.lists.read()


class AdReach(StreamJob):
    """Tracks the click count and approximate distinct users of each ad. State is one small HLL sketch per ad."""

    inputs = ("ad_click_log",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        keep_latest = make_combiner(
            click_count=F.max, reach=lambda reach: max_by(reach, "click_count")
        )
        self.reach = self.table(
            "reach",
            "adid bigint, click_count bigint, reach bigint",
            combine=keep_latest,
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        reach = hll_sketch_estimate(distinct_sketch(col("user_id")))
        return (
            valid_clicks(messages)
            .groupBy("adid")
            .agg(F.count("*").alias("click_count"), reach.alias("reach"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.reach.append(batch_id, batch)

    def result(self) -> DataFrame:
        return self.reach.read_combined()


@job
def ad_city_counts_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain running ad-click totals per day, province, city and ad."""
    return replay(
        CityCounts(spark),
        ad_click_replay_source(data_dir, "province", "city"),
        batches=batches,
    )


@job
def ad_province_top_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Track the three most clicked ads per province and day."""
    return replay(
        ProvinceTopAds(spark),
        ad_click_replay_source(data_dir, "province"),
        batches=batches,
    )


@job
def ad_reach_approx_stream(
    spark: SparkSession, data_dir: str, *, batches: int = DEFAULT_BATCHES
) -> DataFrame:
    """Maintain an approximate count of the distinct users who clicked each ad."""
    return replay(AdReach(spark), ad_click_replay_source(data_dir), batches=batches)

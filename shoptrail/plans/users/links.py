"""Identity resolution for accounts that are likely used by the same people."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from shoptrail.functions.text import non_empty
from shoptrail.jobs import job
from shoptrail.operators.components import connected_components
from shoptrail.operators.joins import join_dimension
from shoptrail.sources.actions import SESSION_KEY, read_actions
from shoptrail.workspace import materialize


def account_groups(actions: DataFrame) -> DataFrame:
    """Return each user's ``group_id`` (the lowest user id in the group) and ``group_size``."""
    logins = materialize(actions.select(*SESSION_KEY).distinct(), "logins")
    shared_sessions = (
        logins.filter(non_empty(col("session_id")))
        .groupBy("session_id")
        .agg(F.min("user_id").alias("first_user"), count("*").alias("users"))
        .filter("users > 1")
    )
    # Linking each user to the session's lowest user id yields the same connected components as linking all pairs.
    edges = join_dimension(logins, shared_sessions.drop("users"), "session_id").select(
        "user_id", "first_user"
    )
    non_root_users = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = non_root_users.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )

    users = logins.select("user_id").distinct().join(non_root_users, "user_id", "left")
    with_group_id = users.withColumn("group_id", coalesce("group_id", "user_id"))
    with_group_size = join_dimension(
        with_group_id, group_sizes, "group_id", "left"
    ).fillna({"group_size": 1})
    return with_group_size.select("user_id", "group_id", "group_size")


@job
def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by shared session ids, directly or transitively."""
    return account_groups(read_actions(spark, data_dir))

"""Labelled buckets for visit length and step length."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, when


@dataclass(frozen=True)
class Buckets:
    """Contiguous buckets for the ``<measure>_length`` column, defined by inclusive lower bounds in ascending order."""

    measure: str
    lowest: Mapping[str, int]

    def label(self) -> Column:
        """Return the value's bucket label, or null if the value is below the first bucket."""
        value = col(f"{self.measure}_length")
        (last_label, last_bound), *remaining_buckets = reversed(self.lowest.items())
        label_expr = when(value >= last_bound, last_label)
        for label, lower_bound in remaining_buckets:
            label_expr = label_expr.when(value >= lower_bound, label)
        return label_expr


# Task report buckets. Boundary values (30 seconds, 60 steps) fall in the lower bucket.
VISIT_BUCKETS = Buckets(
    "visit",
    {
        "0s": 0,
        "1s_3s": 1,
        "4s_6s": 4,
        "7s_9s": 7,
        "10s_30s": 10,
        "30s_60s": 31,
        "1m_3m": 61,
        "3m_10m": 181,
        "10m_30m": 601,
        "30m": 1801,
    },
)
STEP_BUCKETS = Buckets(
    "step", {"1_3": 1, "4_6": 4, "7_9": 7, "10_30": 10, "30_60": 31, "60": 61}
)

# Daily report buckets. Boundary values fall in the upper bucket; 以上 means "and above".
VISIT_TAGS = Buckets(
    "visit",
    {
        "0s": 0,
        "1s~3s": 1,
        "4s~6s": 4,
        "7s~9s": 7,
        "10s~30s": 10,
        "30s~60s": 30,
        "1m~3m": 60,
        "3m~10m": 180,
        "10m~30m": 600,
        "30m以上": 1800,
    },
)
STEP_TAGS = Buckets(
    "step", {"1~3": 1, "4~6": 4, "7~9": 7, "10~30": 10, "30~60": 30, "60以上": 60}
)

TASK_BUCKETS = (VISIT_BUCKETS, STEP_BUCKETS)
DAILY_BUCKETS = (VISIT_TAGS, STEP_TAGS)

"""Shared logic for sliding-window jobs: counts are pre-aggregated per time step, then summed into windows."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.operators.combining import Combiner
from shoptrail.sources.stored_table import VersionedTable, partition_by_period
from shoptrail.streaming.job import StreamJob

STEPS_PER_PARTITION = 10_000


def read_step_range(
    table: VersionedTable, column: str, first: int, last: int
) -> DataFrame:
    """Read the rows for steps ``first`` through ``last``, pruning partitions outside that range."""
    partitions = [
        name
        for name in table.slices()
        if first // STEPS_PER_PARTITION <= int(name) <= last // STEPS_PER_PARTITION
    ]
    return table.read(partitions).filter(col(column).between(first, last))


class SlidingJob(StreamJob):
    """Base job for windows of ``window_steps`` steps that slide by one step. Out-of-order rows are never dropped.

    Each batch appends its own counts per ``step_no``, so overlapping windows need no extra storage and no state stays
    in memory between batches. A window is identified by its exclusive end step. While the stream runs, readers can
    fetch the latest windows, or those changed by the last batch, without scanning the full history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        window_steps: int,
        columns: str,
        combine: Combiner,
    ):
        super().__init__(spark, folder)
        self.window_steps = window_steps
        partitioning = partition_by_period(col("step_no"), STEPS_PER_PARTITION)
        self.steps = self.table(
            "steps", f"step_no bigint, {columns}", combine=combine, slicing=partitioning
        )

    @abstractmethod
    def step_counts(self, batch: DataFrame) -> DataFrame:
        """Aggregate a batch, which has a ``step_no`` column, into per-step counts."""

    @abstractmethod
    def windows(self, steps: DataFrame, end_range: tuple[int, int] | None) -> DataFrame:
        """Sum per-step counts into the windows whose end step is within ``end_range``, or all windows if it is None."""

    def store(self, batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("step_no"), F.max("step_no")).first()
        if first is not None:
            latest = max(last, self.steps.notes(before=batch_id).get("latest", last))
            self.steps.append(
                batch_id, self.step_counts(batch), latest=latest, changed=[first, last]
            )

    def _windows_between(self, first: int, last: int) -> DataFrame:
        return self.windows(
            read_step_range(self.steps, "step_no", first - self.window_steps, last - 1),
            (first, last),
        )

    def latest_windows(self, count: int = 1) -> DataFrame:
        """Return the last ``count`` windows, up to the one that ends with the latest step seen."""
        latest = self.steps.notes().get("latest", 0)
        return self._windows_between(latest + 2 - count, latest + 1)

    def changed_windows(self) -> DataFrame:
        """Return all windows from the first to the last one affected by the most recent batch."""
        first, last = self.steps.notes().get("changed", (0, 0))
        return self._windows_between(first + 1, last + self.window_steps)

    def result(self) -> DataFrame:
        return self.windows(self.steps.read(), None)

"""A versioned Parquet table with exactly-once writes per batch.

Plain Parquet has no upsert. Each batch writes new files and then publishes a small manifest listing the
folders that make up the table, so a failure at any point leaves the last committed snapshot intact, and a
replayed batch is detected by its ID. A table can be partitioned (by day, for example) so that a batch reads
and rewrites only the affected partitions. The API refers to partitions as *slices*.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from shoptrail.filesystem import FileSystem
from shoptrail.functions.times import WEEK, to_period_index

# Once a partition has this many segments in the same tier, the next append compacts them into one.
PARTS_PER_MERGE = 16

# The partition values to select, or None for all partitions.
PartitionValues = Collection[str] | None


class PartitionSpec(NamedTuple):
    """A table's partitioning. Folders are named ``<name>=<value>``, with date or integer values."""

    name: str
    value: Column


def partition_by_column(name: str) -> PartitionSpec:
    return PartitionSpec(name, col(name))


def partition_by_period(column: Column, length: int) -> PartitionSpec:
    return PartitionSpec("period", to_period_index(column, length))


def partition_by_week(epoch_seconds: Column) -> PartitionSpec:
    return PartitionSpec("week", to_period_index(epoch_seconds, WEEK))


class _Segment(NamedTuple):
    """A folder of data files for one partition. ``tier`` is its compaction level."""

    slice: str
    folder: str
    tier: int


class _Snapshot(NamedTuple):
    batch_id: int
    parts: list[_Segment]
    notes: dict


class VersionedTable:
    """A table stored under ``folder``. Requires a single writer with increasing batch IDs.

    ``combine`` reduces rows with the same key to one; it must give the same result when applied incrementally.
    ``before`` reads the snapshot preceding the given batch, which is what a replayed batch needs. ``notes``
    are small metadata values, such as an input offset, committed atomically with a batch's rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        slicing: PartitionSpec | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._slicing = slicing
        self._files = FileSystem(spark, folder)
        self._own_batches: dict[int, str] = {}

    def read(
        self, partitions: PartitionValues = None, before: int | None = None
    ) -> DataFrame:
        """Read the rows as stored. Their files are retained at least until the second batch from now."""
        return self._scan(self._parts(partitions, before))

    def read_combined(self) -> DataFrame:
        """Read an append-only table, merging on read to return one row per key."""
        return self._combine(self.read()).select(self._schema.names)

    def notes(self, before: int | None = None) -> dict:
        return self._version(before).notes

    def slices(self) -> set[str]:
        return {segment.slice for segment in self._version().parts}

    def next_batch_id(self) -> int:
        return self._version().batch_id + 1

    def slices_aggregate(self) -> Column:
        """Return an aggregate expression that collects the distinct partition values."""
        return collect_set(self._slicing.value).cast("array<string>")

    def slices_of(self, rows: DataFrame) -> PartitionValues:
        """Return the distinct partition values in ``rows``, or None if the table is unpartitioned."""
        return (
            None
            if self._slicing is None
            else rows.agg(self.slices_aggregate()).first()[0]
        )

    def append(self, batch_id: int, rows: DataFrame, **notes) -> None:
        """Append rows. Small segments are compacted by tier, so each row is rewritten only a few times."""
        segments = self._parts(None, batch_id)
        tier_counts = Counter((segment.slice, segment.tier) for segment in segments)
        to_compact = [
            segment
            for segment in segments
            if tier_counts[segment.slice, segment.tier] >= PARTS_PER_MERGE
        ]
        self._commit(
            batch_id,
            self._merged(to_compact, rows) if to_compact else rows,
            to_compact,
            notes,
        )

    def upsert(
        self,
        batch_id: int,
        updates: DataFrame,
        partitions: PartitionValues = None,
        **notes,
    ) -> None:
        """Merge ``updates`` into ``partitions``, which defaults to the partitions present in ``updates``."""
        affected_segments = self._parts(
            self.slices_of(updates) if partitions is None else partitions, batch_id
        )
        self._commit(
            batch_id, self._merged(affected_segments, updates), affected_segments, notes
        )

    def replace(
        self,
        batch_id: int,
        rows: DataFrame,
        partitions: PartitionValues = None,
        **notes,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows``."""
        self._commit(batch_id, rows, self._parts(partitions, batch_id), notes)

    def _parts(self, partitions: PartitionValues, before: int | None) -> list[_Segment]:
        return [
            segment
            for segment in self._version(before).parts
            if partitions is None or segment.slice in partitions
        ]

    def _scan(self, segments: list[_Segment]) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        if not segments:
            return reader.parquet().limit(0)
        paths = (f"{self._folder}/{segment.folder}" for segment in segments)
        return (
            reader.option("basePath", self._folder)
            .parquet(*paths)
            .select(self._schema.names)
        )

    def _merged(self, segments: list[_Segment], rows: DataFrame) -> DataFrame:
        return self._combine(
            self._scan(segments).unionByName(rows.select(self._schema.names))
        )

    def _commit(
        self, batch_id: int, rows: DataFrame, replaced: list[_Segment], notes: dict
    ) -> None:
        previous = self._version()
        if batch_id <= previous.batch_id:
            # The batch is already committed, but Spark only saves streaming state if the rows are evaluated.
            rows.write.format("noop").mode("append").save()
            return
        batch_folder = f"batch={batch_id}_{uuid.uuid4().hex}"
        added = [
            _Segment(
                name,
                folder,
                max(
                    (segment.tier + 1 for segment in replaced if segment.slice == name),
                    default=0,
                ),
            )
            for name, folder in self._write(rows, batch_folder).items()
        ]
        current = _Snapshot(
            batch_id,
            sorted({*previous.parts, *added} - set(replaced)),
            previous.notes | notes,
        )
        self._files.publish_text(
            self._record_path(batch_id), json.dumps(current._asdict())
        )
        self._retire(previous.parts + current.parts)
        self._own_batches[batch_id] = batch_folder

    def _write(self, rows: DataFrame, batch_folder: str) -> dict[str, str]:
        """Write the rows to a new folder and return a mapping of partition value to relative path."""
        rows = rows.to(self._schema)
        target = f"{self._folder}/{batch_folder}"
        if self._slicing is None:
            rows.write.parquet(target)
            return {"all": batch_folder}
        rows.withColumn(*self._slicing).write.partitionBy(self._slicing.name).parquet(
            target
        )
        return {
            name.partition("=")[2]: f"{batch_folder}/{name}"
            for name in self._files.names(target, "*=*")
        }

    def _retire(self, live_segments: list[_Segment]) -> None:
        """Delete batches written by this instance that the two latest snapshots no longer reference."""
        referenced_folders = {segment.folder.split("/")[0] for segment in live_segments}
        for batch_id, batch_folder in list(self._own_batches.items())[:-1]:
            if batch_folder not in referenced_folders:
                self._files.remove(self._record_path(batch_id))
                self._files.remove(f"{self._folder}/{self._own_batches.pop(batch_id)}")

    def _record_path(self, batch_id: int) -> str:
        return f"{self._folder}/_versions/{batch_id}.json"

    def _version(self, before: int | None = None) -> _Snapshot:
        batch_ids = (
            int(name.removesuffix(".json"))
            for name in self._files.names(f"{self._folder}/_versions", "*.json")
        )
        latest_id = max(
            (batch_id for batch_id in batch_ids if before is None or batch_id < before),
            default=None,
        )
        if latest_id is None:
            return _Snapshot(-1, [], {})
        manifest = json.loads(self._files.read_text(self._record_path(latest_id)))
        return _Snapshot(
            latest_id,
            [_Segment(*segment) for segment in manifest["parts"]],
            manifest["notes"],
        )

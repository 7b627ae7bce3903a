"""Corpus-wide lookups for every word or byte of every document, without a Spark row per word or byte.

Documents are materialized once, in shards of a few megabytes. Each shard reduces its text to distinct keys and packs
them into one request row per hash bucket. Spark groups the requests by bucket, which co-locates equal keys from all
shards, and shuffles the packed responses back to the shards. The text itself is never shuffled again, and each key
is sent to its bucket at most once per shard, regardless of its frequency.

Packing is effective while a shard has more keys than there are shards, so very large corpora should use the largest
shards that fit in task memory. Beyond that, each row holds a single key, and the cost is still linear in corpus size.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, octet_length, shiftright, shiftrightunsigned
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.corpus import Columns, to_arrow_table
from shoptrail.llm.dealing import ROW_HASH, with_row_hash
from shoptrail.llm.ragged import packed, packed_counts, run_bounds
from shoptrail.runtime import get_shuffle_partitions
from shoptrail.workspace import materialize, materialize_bucketed

_ROW_BYTES = 32
_SMALLEST_SHARD = 512 << 10
_SHARDS_PER_TASK = 64
_ADDRESS_SCHEMA = "shard int, serial int"


def doc_sort_keys(shard: pa.Table) -> np.ndarray:
    """Return a shard's document ids, replacing nulls with the maximum int64 so they sort last."""
    return shard["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def pack_bucket_requests(buckets: np.ndarray, **fields: np.ndarray) -> Columns:
    """Pack records, already sorted by bucket, into one request per bucket. 2-D fields hold a row of counts per record."""
    bounds = run_bounds(buckets)
    columns = {
        name: (packed_counts if field.ndim > 1 else packed)(field, bounds)
        for name, field in fields.items()
    }
    return {"bucket": buckets[bounds[:-1]]} | columns


class ShardedCorpus:
    """Rows with ``doc_id`` and a non-null ``text``, hash-partitioned into ``count`` shards of about ``shard_bytes``.

    Per-shard functions always receive rows sorted by ``doc_id``, nulls last. Ties are broken by row hash
    (see ``dealing``), both within a shard and across shards.
    """

    def __init__(self, texts: DataFrame, shard_bytes: int):
        spark = texts.sparkSession
        hashed_df, total_bytes = with_row_hash(
            texts, octet_length("text") + _ROW_BYTES, shard_bytes
        )
        min_parallelism = min(
            spark.sparkContext.defaultParallelism,
            math.ceil(total_bytes / _SMALLEST_SHARD),
        )
        self.count = max(math.ceil(total_bytes / shard_bytes), min_parallelism, 1)
        self._carried = [field for field in texts.schema if field.name != "text"]
        target_tasks = max(
            get_shuffle_partitions(spark),
            min_parallelism,
            self.count // _SHARDS_PER_TASK,
        )
        self._tasks = min(
            target_tasks,
            self.count,
            int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )
        sharded_df = hashed_df.withColumn(
            "_tie", shiftrightunsigned(ROW_HASH, 32)
        ).drop(ROW_HASH)
        sharded_df = sharded_df.withColumn(
            "_shard", shiftright(col("_tie") * self.count, 32).cast("int")
        )
        self._rows = materialize_bucketed(sharded_df, "shards", "_shard", self._tasks)

    def _per_shard(
        self,
        shard_fn: Callable[..., Columns],
        schema: StructType,
        lookups: Sequence[DataFrame],
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)
        lookup_ids = range(len(lookups))

        def process_shard(rows, response_rows):
            shard = rows.sort_by([("doc_id", "ascending"), ("_tie", "ascending")])
            responses = [
                response_rows.filter(pc.field("topic") == i).sort_by("serial")["answer"]
                for i in lookup_ids
            ]
            return to_arrow_table(shard_fn(shard, *responses), arrow_schema)

        shards = self._rows.groupBy("_shard")
        if not lookups:
            return shards.applyInArrow(lambda rows: process_shard(rows, None), schema)
        # A union preserves its inputs' bucketing only if the key is aliased, which drops the table qualifier.
        shard_key = col("shard").alias("_shard")
        tagged_dfs = (
            lookups[i].select(shard_key, "serial", "answer", lit(i).alias("topic"))
            for i in lookup_ids
        )
        return shards.cogroup(
            reduce(DataFrame.union, tagged_dfs).groupBy("_shard")
        ).applyInArrow(process_shard, schema)

    def consult(
        self,
        request_fn: Callable[..., Columns],
        fields: Sequence[str],
        response_fn: Callable[[pa.Table], Columns],
        lookups: Sequence[DataFrame] = (),
        totals: Sequence[str] = (),
        by_shard: bool = False,
    ) -> DataFrame:
        """Run a lookup: shuffle every shard's requests to their buckets and materialize the responses.

        ``request_fn(shard, *prior_responses)`` returns rows of ``bucket`` and the binary ``fields``.
        ``response_fn(requests)`` receives one bucket's rows, sorted by shard. For each row it returns a binary
        ``answer`` and the integer ``totals`` for the caller to sum. Pass the result in ``lookups`` to a later step
        to give each shard its responses in request order.

        By default, responses are shuffled to their shards on every read. ``by_shard`` shuffles them once, before
        writing, so a step whose lookups are all stored this way reads them without a shuffle. Use it when several
        steps read the same responses.
        """
        request_schema = StructType.fromDDL(
            ", ".join(
                [_ADDRESS_SCHEMA, "bucket int", *(f"{name} binary" for name in fields)]
            )
        )
        response_schema = StructType.fromDDL(
            ", ".join(
                [
                    _ADDRESS_SCHEMA,
                    "answer binary",
                    *(f"{name} bigint" for name in totals),
                ]
            )
        )
        arrow_response_schema = to_arrow_schema(response_schema)

        def build_requests(shard, *prior_responses):
            requests = request_fn(shard, *prior_responses)
            serial = np.arange(len(requests["bucket"]))
            return {
                "shard": np.full_like(serial, shard["_shard"][0].as_py()),
                "serial": serial,
            } | requests

        def build_responses(requests):
            requests = requests.sort_by(
                [("shard", "ascending"), ("serial", "ascending")]
            )
            address = {"shard": requests["shard"], "serial": requests["serial"]}
            return to_arrow_table(
                address | response_fn(requests), arrow_response_schema
            )

        buckets = (
            self._per_shard(build_requests, request_schema, lookups)
            .repartitionById(self._tasks, "bucket")
            .groupBy("bucket")
        )
        responses_df = buckets.applyInArrow(build_responses, response_schema)
        if by_shard:
            return materialize_bucketed(responses_df, "answers", "shard", self._tasks)
        return materialize(responses_df, "answers")

    def per_document(
        self,
        shard_fn: Callable[..., Columns],
        output_ddl: str,
        lookups: Sequence[DataFrame],
    ) -> DataFrame:
        """Replace ``text`` with the ``output_ddl`` columns, which ``shard_fn(shard, *responses)`` computes for each row."""
        passthrough_cols = [field.name for field in self._carried]

        def build_output(shard, *responses):
            return {name: shard[name] for name in passthrough_cols} | shard_fn(
                shard, *responses
            )

        return self._per_shard(
            build_output,
            StructType(self._carried + StructType.fromDDL(output_ddl).fields),
            lookups,
        )

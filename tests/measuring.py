"""Context managers that capture stage metrics from Spark's status store."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import SparkSession


def _stages(spark: SparkSession) -> Iterator:
    """Yield the recorded stages, most recent first."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        context.statusStore().stageList(None, False, False, no_quantiles, []).iterator()
    )
    while stages.hasNext():
        yield stages.next()


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the stages from the ``with`` block."""
    last_stage_id = next((stage.stageId() for stage in _stages(spark)), -1)
    new_stages = []
    yield new_stages
    new_stages.extend(
        takewhile(lambda stage: stage.stageId() > last_stage_id, _stages(spark))
    )


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the rows read from files in the ``with`` block. Call it after the block exits."""
    with stages_run(spark) as stages:
        yield lambda: sum(stage.inputRecords() for stage in stages)

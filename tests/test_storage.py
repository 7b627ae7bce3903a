from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error

from shoptrail import workspace
from shoptrail.operators.combining import make_sum_combiner
from shoptrail.operators.partitions import partition_count
from shoptrail.plans.sales.checks import sales_files_load
from shoptrail.plans.sales.reports import sales_yearly_totals
from shoptrail.plans.storage import visit_log
from shoptrail.plans.storage.ad_log import ad_log_compaction
from shoptrail.runtime import default_settings
from shoptrail.sources import database, stored_table
from shoptrail.sources.actions import read_actions
from shoptrail.sources.ad_clicks import read_ad_clicks
from shoptrail.sources.files import read_lines, write_partitioned
from shoptrail.sources.sales_files import SALES_FILES
from shoptrail.sources.stored_table import VersionedTable, partition_by_column
from shoptrail.sources.tables import conform_to_schema, read_table
from tests.comparing import assert_rows, collect_sorted_rows
from tests.shop import NOON, action, ad_click, at


def _files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@pytest.fixture
def output(tmp_path) -> Path:
    return tmp_path / "output"


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: VersionedTable(
        spark,
        str(tmp_path),
        "day int, n bigint",
        make_sum_combiner("n"),
        partition_by_column("day"),
    )


@pytest.fixture
def counts(spark):
    return lambda values: spark.sql(f"VALUES {values} AS counts(day, n)")


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(open_table, counts):
    open_table().upsert(0, counts("(1, 1), (-2, 5), (1, 2)"), a=1)
    unaffected_files = open_table().read(["-2"]).inputFiles()
    for _ in range(2):
        open_table().upsert(1, counts("(1, 10), (3, 1)"), b=2)

    table = open_table()
    assert_rows(table.read(), [(1, 13), (-2, 5), (3, 1)])
    assert_rows(table.read(before=1), [(1, 3), (-2, 5)])
    assert table.read(["-2"]).inputFiles() == unaffected_files
    assert (table.notes(before=1), table.notes()) == ({"a": 1}, {"a": 1, "b": 2})


def test_failed_upsert_leaves_table_unchanged(open_table, counts):
    table = open_table()
    table.upsert(0, counts("(1, 1)"))
    with pytest.raises(SparkRuntimeException):
        table.upsert(
            1, counts("(1, 1)").withColumn("n", raise_error("lost").cast("bigint"))
        )
    assert_rows(table.read(), [(1, 1)])
    table.upsert(1, counts("(1, 1)"))
    assert_rows(table.read(), [(1, 2)])


def test_append_compacts_by_tier_and_deletes_only_own_directories(
    open_table, counts, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored_table, "PARTS_PER_MERGE", 2)
    open_table().append(0, counts("(1, 1)"))
    preexisting_files = _files(tmp_path)
    table = open_table()
    table.append(1, counts("(2, 7)"))
    for batch_id in range(2, 9):
        table.append(batch_id, counts("(1, 1)"))
        if batch_id == 6:
            assert_rows(table.read(["1"]), [(1, 3), (1, 3)])

    assert_rows(table.read(), [(1, 7), (1, 1), (2, 7)])
    assert_rows(table.read_combined(), [(1, 8), (2, 7)])
    assert_rows(table.read(["1"], before=8), [(1, 7)])
    assert preexisting_files <= _files(tmp_path)
    assert len(list(tmp_path.glob("batch=*"))) == 4


def test_database_options_are_read_from_session_config(spark):
    # Dummy credentials for this test.
    options = {
        "url": "jdbc:derby:memory:named;create=true",
        "user": "analyst",
        "password": "made-up",
    }
    database.require_database(spark)
    with default_settings(
        spark, {database.OPTION_PREFIX + name: value for name, value in options.items()}
    ):
        db = database.require_database(spark)
    db.replace_table("numbers", spark.range(3))
    assert db.options == options and "made-up" not in repr(db)
    assert_rows(db.read("analyst.numbers", split_by="id"), [(0,), (1,), (2,)])


def test_append_once_removes_duplicates_from_task_retry(spark, monkeypatch):
    db = database.require_database(spark)
    batch_df = spark.range(4).withColumn("batch", lit(1))
    original_writer = database.Database._writer
    retries = []

    def writer_with_one_retry(self, df, table):
        if not df.isEmpty() and not retries:
            retries.append(original_writer(self, df.limit(2), table).save())
        return original_writer(self, df, table)

    monkeypatch.setattr(database.Database, "_writer", writer_with_one_retry)
    db.append_once("retried", batch_df, "batch", [1])
    assert retries
    assert_rows(db.read("retried"), batch_df.collect())


def test_database_requires_jdbc_url_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(database, "in_one_process", lambda _: False)
    with pytest.raises(RuntimeError, match="jdbc.url"):
        database.require_database(spark)


def test_materialized_tables_use_shared_directory(spark, monkeypatch):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in file
        for file in workspace.materialize(spark.range(3), "test").inputFiles()
    )

    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.shoptrail.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(workspace, "on_one_machine", lambda _: False)
    with pytest.raises(RuntimeError, match="every executor"):
        workspace.unique_folder_path(spark, "test")


def test_materialize_with_cleanup_deletes_only_intermediate_tables(spark):
    existing_df = workspace.materialize(spark.range(3), "earlier")
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(
            workspace.materialize_bucketed(existing_df, "step", "id", buckets=2)
        )
        return intermediate_dfs[0]

    assert_rows(
        workspace.materialize_with_cleanup(build, "result"), existing_df.collect()
    )
    assert not any(
        Path(file.removeprefix("file:")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )


def test_small_cached_result_has_one_partition(spark):
    with workspace.cached(
        spark.range(100).groupBy(col("id") % 50).count()
    ) as counts_df:
        assert partition_count(counts_df) == 1


def test_conform_to_schema_selects_casts_and_requires_columns(spark):
    assert conform_to_schema(
        spark.sql("SELECT 'x' AS params, 1 AS task_id, 2 AS other"), "analysis_task"
    ).dtypes == [
        ("task_id", "bigint"),
        ("params", "string"),
    ]
    with pytest.raises(AnalysisException):
        conform_to_schema(spark.range(1), "analysis_task")


def test_ingest_loads_or_rejects_every_row_and_overwrites_output(spark, shop, output):
    visit_log.action_log_ingest(
        spark,
        shop(user_visit_action=[action("old", 1, at(-99_999))]),
        output=str(output),
    )
    invalid_actions = [action("", 1, "never"), action("s", 1, "never")]
    data_dir = shop(user_visit_action=[action("s", 1, NOON), *invalid_actions])

    assert visit_log.action_log_ingest(spark, data_dir, output=str(output)).count() == 1
    assert [
        partition_dir.name for partition_dir in output.glob("actions/action_day=*")
    ] == ["action_day=2019-11-26"]
    source_rows = collect_sorted_rows(
        read_actions(spark, data_dir).filter("action_time = 'never'")
    )
    expected = [
        (*row, reason) for row, reason in zip(source_rows, ["no_session", "bad_time"])
    ]
    assert_rows(spark.read.parquet(str(output / "rejected")), expected)


def test_reload_does_not_rewrite_other_date_partitions(spark, shop, output):
    actions_df = read_actions(
        spark,
        shop(user_visit_action=[action("s", 1, NOON), action("s", 1, at(86_400))] * 2),
    )
    write_partitioned(actions_df, str(output), "action_date")
    other_day_files = _files(output / "action_date=2019-11-27")
    for _ in range(2):
        visit_log.reload_previous_day(actions_df, str(output), date(2019, 11, 27))
    assert _files(output / "action_date=2019-11-27") == other_day_files
    assert_rows(
        spark.read.parquet(str(output)).groupBy(F.day("action_date")).count(),
        [(26, 1), (27, 2)],
    )


def test_export_is_globally_sorted_in_file_name_order(
    spark, odd_dir, output, no_adaptive
):
    row_count = visit_log.actions_sorted_export(
        spark, odd_dir, output=str(output)
    ).count()
    files = sorted(_files(output))
    assert len(files) > 1
    sequence_numbers = [
        seq_no for file in files for seq_no in pq.read_table(file)["seq_no"].to_pylist()
    ]
    assert sequence_numbers == list(range(1, row_count + 1))


def test_partition_profile_covers_all_rows(spark, odd_dir):
    days = read_actions(spark, odd_dir).toArrow()["action_date"].to_pylist()
    partition_ids, row_counts, min_dates, max_dates = zip(
        *collect_sorted_rows(
            visit_log.action_partition_profile(spark, odd_dir, partitions=3)
        )
    )
    assert (partition_ids, sum(row_counts), min(min_dates), max(max_dates)) == (
        (0, 1, 2),
        len(days),
        min(days),
        max(days),
    )


@pytest.mark.parametrize("files_per_day", [1, 3, 5])
def test_compaction_balances_files_despite_duplicates(
    spark, shop, output, files_per_day
):
    clicks = [ad_click(i, None, 1, at(86_400 * (i % 3))) for i in range(1, 6001)]
    clicks += [ad_click(0, 1, 1, NOON)] * 9000
    data_dir = shop(ad_click_log=clicks)
    report = collect_sorted_rows(
        ad_log_compaction(
            spark, data_dir, files_per_day=files_per_day, output=str(output)
        )
    )

    assert [row[1:4] for row in report] == [
        (11_000, 2001, files_per_day),
        *[(2000, 2000, files_per_day)] * 2,
    ]
    for day, row_count, _, _, max_file_rows in report:
        file_row_counts = [
            pq.read_metadata(file).num_rows
            for file in _files(output / f"arrival_date={day}")
        ]
        assert (
            len(file_row_counts) == files_per_day
            and max_file_rows == max(file_row_counts) <= 1.2 * row_count / files_per_day
        )
    assert_rows(
        spark.read.parquet(str(output)).drop("arrival_date"),
        collect_sorted_rows(read_ad_clicks(spark, data_dir)),
    )


def test_sales_lines_are_either_loaded_or_quarantined(spark, odd_dir, output):
    outcomes = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            sales_files_load(spark, odd_dir, quarantine=str(output))
        )
    }
    loaded_counts = Counter(
        name for (name, _), outcome in outcomes.items() if outcome == "loaded"
    )
    assert {
        file.file_name: spark.sql(f"TABLE {file.view_name}").count()
        for file in SALES_FILES
    } == loaded_counts

    lines = [
        (name, *line)
        for name in loaded_counts
        for line in collect_sorted_rows(read_table(spark, odd_dir, name))
    ]
    expected = [
        (*line, outcomes[line[:2]]) for line in lines if outcomes[line[:2]] != "loaded"
    ]
    assert_rows(spark.read.parquet(str(output)), expected)


def test_jobs_run_on_views_of_plain_text_files(spark, tmp_path):
    files = {
        "tb_stock": "A1,NORTH,2003-1-1\nA2,NORTH,2003-1-1\nshort,line\n",
        "tb_stock_detail": "A1,0,hat,2,10.5,21\nA1,1,cap,-1,5,-5\nA2,0,hat,1,10.5,10.5\n",
        "tb_date": "2003-1-1,200301,2003,1,1,3,1,1,1,1\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
        read_lines(spark, str(tmp_path / name)).createOrReplaceTempView(name)
    assert_rows(sales_yearly_totals(spark, "catalog:"), [(2003, 3, 2, 26.5)])


def test_failed_rerun_preserves_existing_rows(spark):
    db = database.require_database(spark)
    db.append_once("kept", spark.sql("SELECT 1 AS batch, 7 AS n"), "batch", [1])
    with pytest.raises(Exception, match="outside the range"):
        db.append_once(
            "kept", spark.sql("SELECT 1 AS batch, 12345678901 AS n"), "batch", [1]
        )
    assert_rows(db.read("kept"), [(1, 7)])


def test_replace_table_overwrites_schema(spark):
    db = database.require_database(spark)
    db.replace_table("reshaped", spark.range(2))
    db.replace_table("reshaped", spark.sql("SELECT 'x' AS name, 1 AS n"))
    assert_rows(db.read("reshaped"), [("x", 1)])


def test_every_connection_gets_all_jdbc_options(spark):
    database.require_database(spark)
    db = database.Database(
        spark, {"url": "jdbc:derby:memory:by_option", "create": "true"}
    )
    db.create_table("numbers", spark.range(1))
    assert db.read("numbers").isEmpty()

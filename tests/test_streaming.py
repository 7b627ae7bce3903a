"""Test streaming jobs with out-of-order rows and crashes, which a replay doesn't produce."""

import random
from datetime import datetime
from pathlib import Path
from unittest.mock import MagicMock, call

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shoptrail.jobs import get_all_jobs
from shoptrail.operators.partitions import estimate_size_bytes
from shoptrail.runtime import default_settings
from shoptrail.sources.stored_table import VersionedTable
from shoptrail.sources.tables import SCHEMAS, table_path
from shoptrail.streaming.ads.archive import ClickArchive
from shoptrail.streaming.ads.attribution import PaymentAttribution
from shoptrail.streaming.ads.counts import ProvinceTopAds
from shoptrail.streaming.ads.fraud import AcceptedClicks, Blacklist
from shoptrail.streaming.ads.trends import SlidingHourCounts
from shoptrail.streaming.feeds import read_file_stream, messages_to_lines, read_stream
from shoptrail.streaming.replay import ReplaySource, topic_replay_source, replay
from shoptrail.streaming.visits.access import AccessFilter
from shoptrail.streaming.visits.sessions import GapVisits, SessionBuckets
from shoptrail.streaming.words.monitors import (
    FrequentWords,
    PrintedWordCount,
    word_count_live_feed,
)
from shoptrail.streaming.words.trending import TrendingWords
from shoptrail.streaming.words.windows import ClosedWindowWordCount, WindowedWordCount
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows,
    collect_sorted_rows,
)
from tests.measuring import rows_read, stages_run
from tests.shop import NOON, action, ad_click, to_arrow_table, at, message

OPTIONS = {WindowedWordCount: {"length": 9, "step": 3}}


class MicroBatchRunner:
    """Run a streaming job one micro-batch at a time, starting a new job instance for each batch."""

    def __init__(self, spark, folder: Path, job_class, **options):
        self.new_job = lambda: job_class(spark, str(folder / "job"), **options)
        self.inboxes = {table: folder / table for table in job_class.inputs}
        for input_dir in self.inboxes.values():
            input_dir.mkdir()
        self.streams = [
            read_file_stream(spark, str(input_dir), SCHEMAS[table])
            for table, input_dir in self.inboxes.items()
        ]

    def put(self, *batches: list[dict]) -> None:
        for (table, input_dir), rows in zip(self.inboxes.items(), batches):
            pq.write_table(
                to_arrow_table(table, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )

    def deliver(self, *batches: list[dict]):
        self.put(*batches)
        job = self.new_job()
        job.run(*self.streams)
        return job

    def deliver_and_crash(self, *batches: list[dict]):
        """Crash the job after it writes the batch but before Spark commits the checkpoint, then restart it."""
        self.put(*batches)
        job = self.new_job()
        original_store = job.store

        def store_then_fail(batch_df, batch_id):
            original_store(batch_df, batch_id)
            raise RuntimeError("power cut")

        job.store = store_then_fail
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.run(*self.streams)
        return self.deliver()


@pytest.mark.parametrize("commits", [1, 2])
def test_recovers_from_crash_between_table_commits(
    spark, tmp_path, monkeypatch, commits
):
    clicks = [ad_click(i, 1, 1 + i // 4, at(i)) for i in range(5)]
    runner = MicroBatchRunner(spark, tmp_path, AcceptedClicks, limit=2)
    runner.deliver(clicks[:2])

    original_commit = VersionedTable._commit
    remaining_commits = iter(range(commits))

    def commit_or_fail(*args):
        if next(remaining_commits, None) is None:
            raise RuntimeError("power cut")
        original_commit(*args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(VersionedTable, "_commit", commit_or_fail)
        runner.deliver(clicks[1:])
    assert_rows(runner.deliver().result().drop("click_date"), [(1, 3, 1), (2, 0, 1)])


@pytest.mark.parametrize("name", ["ad_blacklist_stream", "user_visits_gap_stream"])
def test_compaction_does_not_change_results(spark, odd_dir, monkeypatch, name):
    monkeypatch.setattr("shoptrail.sources.stored_table.PARTS_PER_MERGE", 2)
    assert_matches_reference_sql(
        get_all_jobs()[name](spark, odd_dir, batches=6), name, odd_dir
    )


def test_blacklisted_users_are_ignored_in_subsequent_batches(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, Blacklist, limit=2)
    assert_rows(
        runner.deliver(
            [ad_click(1, 1, 1, NOON)] * 3 + [ad_click(2, 2, 1, NOON)] * 2
        ).result(),
        [(1,)],
    )
    job = runner.deliver([ad_click(3, 1, 9, NOON)] * 3 + [ad_click(4, 2, 1, NOON)])
    assert_rows(job.result(), [(1,), (2,)])
    assert_rows(job.offences.read().drop("click_date"), [(1, 1, 3), (2, 1, 3)])


def test_rejected_messages_have_reasons(spark, tmp_path):
    invalid_clicks = [ad_click(1, None, None, NOON), ad_click(2, 1, None, NOON)]
    invalid_clicks += [
        ad_click(3, 1, 1, NOON, click_ms=None),
        ad_click(4, 1, 1, NOON, click_ms=0),
    ]
    job = MicroBatchRunner(spark, tmp_path, ClickArchive).deliver(invalid_clicks)
    reasons = ["no_user", "no_ad", "no_time", "implausible_time"]
    assert_rows(job.rejected.read().select("msg_id", "reason"), enumerate(reasons, 1))
    assert job.result().isEmpty()


def test_late_payment_is_attributed_to_clicks_from_earlier_batches_and_weeks(
    spark, tmp_path
):
    def make_payment(seconds: int) -> dict:
        return action(None, 1, at(seconds), pay_product_ids="1")

    week_boundary = 36 * 3600
    runner = MicroBatchRunner(spark, tmp_path, PaymentAttribution)
    clicks = [
        ad_click(1, 1, 5, at(week_boundary - 3599.5)),
        ad_click(2, 1, 5, at(week_boundary)),
    ]
    runner.deliver(clicks, [make_payment(week_boundary + 1)])
    job = runner.deliver(
        [ad_click(3, 1, 5, at(week_boundary + 0.5))], [make_payment(week_boundary)]
    )
    assert_rows(
        job.result(),
        [
            (1, 5, 1, at(week_boundary)),
            (2, 5, 1, at(week_boundary)),
            (3, 5, 1, at(week_boundary + 1)),
        ],
    )


def test_late_action_merges_two_visits(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, GapVisits)
    assert (
        runner.deliver([action(None, 1, NOON), action(None, 1, at(1800))])
        .result()
        .count()
        == 2
    )
    assert_rows(
        runner.deliver([action(None, 1, at(1))]).result(), [(1, NOON, at(1800), 3)]
    )


def test_blacklist_update_applies_to_next_batch(spark, tmp_path):
    blacklist_path = table_path(str(tmp_path), "blocked_users")
    runner = MicroBatchRunner(spark, tmp_path, AccessFilter, data_dir=str(tmp_path))
    job = runner.new_job()
    query = job.start(*runner.streams, every="100 milliseconds")
    try:
        for day, blocked_user in enumerate(["ann", "bob"]):
            pq.write_table(
                to_arrow_table("blocked_users", [{"username": blocked_user}]),
                blacklist_path,
            )
            runner.put(
                [
                    message(0, f"{day},ann", topic="access"),
                    message(1, f"{day},bob", topic="access"),
                ]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [(1, "0,bob"), (0, "1,ann")])


def test_watermark_emits_closed_windows_once_and_drops_late_lines(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, ClosedWindowWordCount)
    assert runner.deliver([message(1, "a", at(610))]).result().isEmpty()
    second_batch = [
        message(2, "late", NOON),
        message(3, "a", at(609)),
        message(4, "open", at(700)),
    ]
    job = runner.deliver_and_crash(second_batch)
    assert_rows(
        job.result(), [(at(start), at(start + 9), "a", 2) for start in (603, 606, 609)]
    )


def test_each_batch_is_counted_and_printed_independently(spark, tmp_path, capsys):
    runner = MicroBatchRunner(spark, tmp_path, PrintedWordCount)
    runner.deliver([message(1, "a b a")])
    job = runner.deliver([message(2, "b  c")])
    assert_rows(job.result(), [(0, "a", 2), (0, "b", 1), (1, "b", 1), (1, "c", 1)])
    assert "Batch 0: 2 'a' 1 'b' Batch 1: 1 'b' 1 'c'" in " ".join(
        capsys.readouterr().err.split()
    )


def test_multi_file_table_is_replayed_without_copying(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(ReplaySource, "copy_in_batches")
    table_dir = Path(table_path(str(tmp_path), "stream_lines"))
    table_dir.mkdir()
    for i in range(4):
        lines = [message(i, "a"), message(-i, "b", topic="access")]
        pq.write_table(
            to_arrow_table("stream_lines", lines), table_dir / f"{i}.parquet"
        )
    job = PrintedWordCount(spark, str(tmp_path / "job"))
    assert_rows(
        replay(job, topic_replay_source(str(tmp_path), "words"), batches=2),
        [(0, "a", 2), (1, "a", 2)],
    )


def test_frequent_words_summary_stays_within_capacity(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, FrequentWords, share=0.2)
    for batch_id in range(2):
        job = runner.deliver([message(i, f"the w{batch_id}-{i}") for i in range(500)])
        assert job.summary.read().count() <= job.capacity
    assert_rows(job.result(), [("the", 998, 2000)])


def test_live_feeds_keep_only_timestamp_and_value(spark):
    messages_df = spark.sql(
        "SELECT binary('k') AS key, binary('zé') AS value, timestamp_micros(1500001) AS timestamp"
    )
    assert_rows(
        messages_to_lines(messages_df), [(datetime(1970, 1, 1, 0, 0, 1, 500001), "zé")]
    )
    # The socket source doesn't connect until a query starts.
    lines_df = read_stream(spark, "socket://localhost:9", SCHEMAS["stream_lines"])
    assert lines_df.isStreaming and lines_df.dtypes == [
        ("arrived_at", "timestamp_ntz"),
        ("raw_line", "string"),
    ]


@pytest.fixture(scope="module")
def divided_dir(odd_dir, tmp_path_factory) -> str:
    """Copy the edge-case tables, partitioning each streaming input by a column that its jobs need."""
    data_dir = tmp_path_factory.mktemp("divided")
    for table, partition_col in {
        "stream_lines": "topic",
        "ad_click_log": "adid",
        "blocked_users": None,
    }.items():
        arrow_table = pq.read_table(table_path(odd_dir, table))
        pq.write_to_dataset(
            arrow_table,
            table_path(str(data_dir), table),
            partition_cols=partition_col and [partition_col],
        )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "batches"),
    [
        ("word_count_sliding_stream", 2),
        ("access_blacklist_stream", 2),
        ("ad_blacklist_stream", 2),
    ],
)
def test_partitioned_input_does_not_change_results(
    spark, odd_dir, divided_dir, name, batches
):
    assert_matches_reference_sql(
        get_all_jobs()[name](spark, divided_dir, batches=batches), name, odd_dir
    )


def test_large_table_is_replayed_in_more_batches(spark, shop, tmp_path, monkeypatch):
    source = topic_replay_source(
        shop(stream_lines=[message(i, "a", at(i)) for i in range(4)]), "words"
    )
    monkeypatch.setattr(
        "shoptrail.streaming.replay.BATCH_BYTES",
        estimate_size_bytes(source.rows(spark)) / 2,
    )
    assert_rows(
        replay(PrintedWordCount(spark, str(tmp_path)), source, batches=1),
        [(0, "a", 2), (1, "a", 2)],
    )


def test_late_click_is_counted_and_moves_blacklist_cutoff_earlier(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, AcceptedClicks, limit=1)
    first_batch = [
        ad_click(3, 1, 1, at(3)),
        ad_click(4, 1, 2, at(86_400)),
        ad_click(5, 1, 2, at(86_401)),
    ]
    assert_rows(
        runner.deliver(first_batch).result().drop("click_date"), [(1, 1, 0), (2, 2, 0)]
    )
    job = runner.deliver([ad_click(2, 1, 1, at(2)), first_batch[0]])
    assert_rows(job.result().drop("click_date"), [(1, 2, 0), (2, 0, 2)])
    assert_rows(
        runner.deliver([ad_click(1, 1, 1, at(1))]).result().drop("click_date"),
        [(1, 2, 1), (2, 0, 2)],
    )


def test_user_is_blacklisted_without_scanning_earlier_same_day_clicks(spark, tmp_path):
    clicks = [ad_click(i, i % 250, 1, at(i)) for i in range(5003)]
    runner = MicroBatchRunner(spark, tmp_path, AcceptedClicks)
    runner.deliver(clicks[:5000])
    with rows_read(spark) as get_rows_read:
        job = runner.deliver(
            [
                *clicks[4990:],
                ad_click(6000, 2, 9, at(6000)),
                ad_click(6001, 3, 9, at(6001)),
            ]
        )
    assert get_rows_read() < 300
    assert_rows(job.result().drop("click_date"), [(1, 5003, 0), (9, 1, 1)])


def test_click_with_null_arrival_time_sorts_first(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, AcceptedClicks, limit=1)
    runner.deliver([ad_click(1, 1, 1, at(1)), ad_click(2, 1, 2, at(2))])
    job = runner.deliver([ad_click(3, 1, 1, at(3)) | {"arrived_at": None}])
    assert_rows(job.result().drop("click_date"), [(1, 2, 0), (2, 0, 1)])


def test_recent_word_windows_are_read_without_scanning_history(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, WindowedWordCount, length=6, step=3)
    next_day = 86_400
    history_files = set(runner.deliver([message(1, "old")]).result().inputFiles())
    job = runner.deliver(
        [message(2, "a", at(next_day)), message(3, "a b", at(next_day + 3))]
    )
    assert_rows(
        job.latest_windows(),
        [
            (at(next_day), at(next_day + 6), *word_count)
            for word_count in [("a", 2), ("b", 1)]
        ],
    )
    assert_rows(
        job.changed_windows(), collect_sorted_rows(job.result().filter("word != 'old'"))
    )
    assert history_files and history_files.isdisjoint(
        job.changed_windows().inputFiles()
    )


def test_recent_ad_windows_are_read_without_scanning_history(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, SlidingHourCounts)
    next_month = 30 * 86_400
    history_files = set(runner.deliver([ad_click(1, 1, 9, NOON)]).result().inputFiles())
    job = runner.deliver(
        [ad_click(2, 1, 5, at(next_month)), ad_click(3, 1, 5, at(next_month + 3600))]
    )
    assert_rows(
        job.latest_windows(2),
        [(5, at(next_month + 3600), 1), (5, at(next_month + 3660), 1)],
    )
    assert_rows(
        job.changed_windows(), collect_sorted_rows(job.result().filter("adid = 5"))
    )
    assert history_files and history_files.isdisjoint(
        job.changed_windows().inputFiles()
    )


def test_late_line_retracts_trending_word(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, TrendingWords, length=3, step=3, count=1)
    assert_rows(
        runner.deliver([message(1, "b a a", at(3))]).latest_windows(),
        [(at(6), 1, "a", 2, 0)],
    )
    job = runner.deliver([message(2, "a a b")])
    assert_rows(job.result(), [(at(3), 1, "a", 2, 0)])
    assert job.latest_windows().isEmpty()


@pytest.mark.parametrize("broadcast", [True, False])
def test_word_count_is_shuffled_once_for_all_trend_windows(
    spark, tmp_path, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    lines = [message(i, f"w{i}", at(i % 60)) for i in range(20_000)]
    with stages_run(spark) as stages:
        MicroBatchRunner(spark, tmp_path, TrendingWords).deliver(lines)
    # One shuffle for counting and one for ranking.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 2.2 * len(lines)


def test_late_line_does_not_recompute_intervening_trend_windows(spark, tmp_path):
    runner = MicroBatchRunner(spark, tmp_path, TrendingWords)
    runner.deliver([message(i, f"w{i}", at(i % 3000)) for i in range(30_000)])
    with stages_run(spark) as stages:
        runner.deliver([message(-1, "late", at(30)), message(-2, "new", at(3000))])
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 5000


def test_trends_are_correct_across_time_ranges_with_late_duplicate_and_empty_lines(
    spark, shop, tmp_path, no_broadcast
):
    rng = random.Random(7)
    texts = [None, "", "  ", "a", "a b", "b  c c", "A é", "d a d"]
    lines = [
        message(i, rng.choice(texts), at(rng.randrange(1500))) for i in range(1500)
    ]
    lines += [message(-1, "old", datetime(1969, 12, 31, 23, 59, 58)), *lines[:20]]
    runner = MicroBatchRunner(spark, tmp_path, TrendingWords)
    assert (
        runner.deliver(
            [message(-2, None), message(-3, "untimed") | {"arrived_at": None}]
        )
        .result()
        .isEmpty()
    )
    runner.deliver(lines[:-40])
    assert_matches_reference_sql(
        runner.deliver(lines[-40:]).result(),
        "trending_words_stream",
        shop(stream_lines=lines),
    )


@pytest.mark.parametrize(
    ("job_class", "history", "news"),
    [
        (ProvinceTopAds, [ad_click(1, 1, 1, NOON)], [ad_click(2, 1, 1, at(86_400))]),
    ],
)
def test_batch_does_not_rewrite_unaffected_partitions(
    spark, tmp_path, job_class, history, news
):
    runner = MicroBatchRunner(spark, tmp_path, job_class)
    history_files = set(runner.deliver(history).result().inputFiles())
    assert history_files & set(runner.deliver(news).result().inputFiles())


@pytest.mark.parametrize(
    ("job_class", "row"),
    [
        (Blacklist, lambda n: ad_click(n, n, 1, NOON)),
        (SessionBuckets, lambda n: action(f"s{n}", n, NOON)),
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(spark, tmp_path, job_class, row):
    runner = MicroBatchRunner(spark, tmp_path, job_class)
    runner.deliver([row(i) for i in range(5000)])
    with rows_read(spark) as get_rows_read:
        runner.deliver([row(i) for i in range(4990, 5010)])
    assert get_rows_read() < 100


def test_new_session_is_not_shuffled_for_lower_buckets(spark, tmp_path):
    num_sessions = 2000
    actions = [
        action(f"s{i}", i, at(second))
        for i in range(num_sessions)
        for second in (0, 2000)
    ]
    with stages_run(spark) as stages:
        job = MicroBatchRunner(spark, tmp_path, SessionBuckets).deliver(actions)
    assert_rows(
        job.result(), [("visit", "30m", num_sessions), ("step", "1_3", num_sessions)]
    )
    # One shuffle to aggregate the session, plus one per metric.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3.1 * num_sessions


@pytest.mark.parametrize(
    "store", ["HDFSBackedStateStoreProvider", "RocksDBStateStoreProvider"]
)
def test_session_buckets_match_reference_sql_after_every_batch(
    spark, shop, tmp_path, store
):
    rng = random.Random(3)
    runner = MicroBatchRunner(spark, tmp_path, SessionBuckets)
    actions = []
    provider = f"org.apache.spark.sql.execution.streaming.state.{store}"
    with default_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": provider}
    ):
        for _ in range(4):
            batch = [
                action(f"s{i}", i % 7, at(rng.randrange(1 << i % 13)))
                for i in range(300)
                for _ in range(rng.choice([0, 0, 1, 1, 2, 5, 30]))
            ]
            actions += batch
            cumulative_data_dir = shop(user_visit_action=actions)
            assert_matches_reference_sql(
                runner.deliver(batch).result(),
                "session_buckets_stream",
                cumulative_data_dir,
            )


def test_session_buckets_with_missing_keys_and_duplicate_and_late_actions(
    spark, tmp_path
):
    runner = MicroBatchRunner(spark, tmp_path, SessionBuckets)
    invalid_actions = [
        action(None, 1, NOON),
        action("", 1, NOON),
        action("a", 1, None),
        action("a", 1, "noon"),
    ]
    assert runner.deliver(invalid_actions).result().isEmpty()
    runner.deliver_and_crash([action("a", None, NOON), action("a", 1, NOON)] * 2)
    job = runner.deliver_and_crash([action("a", None, at(-31))] * 2 + invalid_actions)
    assert_rows(
        job.result(),
        [
            ("visit", "0s", 1),
            ("visit", "30s_60s", 1),
            ("step", "1_3", 1),
            ("step", "4_6", 1),
        ],
    )


def test_live_feed_uses_five_second_trigger(spark, tmp_path, monkeypatch):
    lines = [message(1, "a a"), message(2, "b", topic="access")]
    pq.write_table(to_arrow_table("stream_lines", lines), tmp_path / "0.parquet")
    triggers = []

    def run_one_batch(job, *streams, every):
        triggers.append(every)
        query = job.start(*streams, every=every)
        query.processAllAvailable()
        query.stop()

    monkeypatch.setattr(PrintedWordCount, "run", run_one_batch)
    assert_rows(word_count_live_feed(spark, "", feed=str(tmp_path)), [(0, "a", 2)])
    assert triggers == ["5 seconds"]


def test_kafka_uri_sets_bootstrap_servers_and_topic(spark):
    mock_spark = MagicMock()
    read_stream(mock_spark, "kafka://one:9092,two:9092/words", SCHEMAS["stream_lines"])
    expected_calls = (
        call.format("kafka")
        .option("kafka.bootstrap.servers", "one:9092,two:9092")
        .options(subscribe="words")
    )
    assert mock_spark.readStream.mock_calls[:3] == expected_calls.call_list()

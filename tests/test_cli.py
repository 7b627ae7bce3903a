import pyarrow.parquet as pq
import pytest

from shoptrail import cli
from shoptrail.jobs import get_all_jobs
from tests.comparing import assert_rows
from tests.shop import NOON, action, to_arrow_table, message


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    assert get_all_jobs().keys() <= set(capsys.readouterr().out.split())


def test_run_passes_options_and_shows_the_result(shop, capsys):
    data_dir = shop(user_visit_action=[action("s", 1, NOON)] * 2)
    cli.main(["run", "action_day_reload", data_dir, "--run-date", "2019-11-27"])
    assert "|2019-11-26|1|1|true|" in capsys.readouterr().out.replace(" ", "")


def test_follow_resumes_and_saves_output(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    command = [
        "follow",
        "UpsertedWordCount",
        str(tmp_path / "job"),
        str(input_dir),
        "--format",
        "json",
    ]
    for i, line in enumerate(["a b a", "b  c"]):
        pq.write_table(
            to_arrow_table("stream_lines", [message(i, line)]),
            input_dir / f"{i}.parquet",
        )
        cli.main([*command, "--save", str(tmp_path / f"saved-{i}")])
    assert_rows(
        spark.read.json(str(tmp_path / "saved-1")), [("a", 2), ("b", 2), ("c", 1)]
    )


def test_sales_and_people_jobs_run_on_text_files(tmp_path, capsys):
    (tmp_path / "ages").mkdir()
    files = {
        "tb_stock.txt": "A1,NORTH,2003-1-1\n",
        "tb_stock_detail.txt": "A1,0,hat,2,10.5,21\r\nA1,1,cap,-1,5,-5",
        "tb_date": "2003-1-1,200301,2003,1,1,3,1,1,1,1\n",
        "ages/one.json": '{"name": "Ann", "age": 10}\nnot JSON\n',
        "ages/two.json": '{"name": "Ann", "age": 21}',
        "sexes.jsonl": '{"name": "Ann", "sex": 1}',
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    for job, row in {
        "sales_yearly_totals": "|2003|2|1|16.00|",
        "people_directory": "|Ann|2|1|15.5|1|",
    }.items():
        cli.main(["run", job, f"text:{tmp_path}"])
        assert row in capsys.readouterr().out.replace(" ", "")

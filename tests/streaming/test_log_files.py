"""The monitor of raw log files. The broken lines here are made up for the tests."""

from eventlens.cli import main
from eventlens.plans.ingest.queries import log_files_monitor
from eventlens.sinks.store import Store
from eventlens.sources.logs import LOG_LINES
from tests.support import assert_matches_sql, numbered, collect_sorted_rows, write_logs


def test_text_file_round_trip_preserves_every_row(spark, tmp_path):
    lines = [
        ("orders", "\N{BYTE ORDER MARK}1,pay,a,50"),
        ("receipts", "a\nb,card\r\n,10"),
        ("receipts", "a,card,10\n"),
        ("receipts", "a,card,10\r"),
        ("receipts", None),
        ("receipts", ""),
        ("receipts", "\0\N{LINE SEPARATOR},card,-1"),
        *(
            (feed, "a,card,10")
            for feed in ("", "other", "Receipts", "a b/ü=%\n", "x" * 300)
        ),
        *(
            ("logins", f"7,a,fail,{epoch_s}")
            for epoch_s in (3602, 3599, 3603, 3599, 3600)
        ),
    ]
    data_dir = write_logs(tmp_path, {LOG_LINES: numbered(lines)})
    result_df = log_files_monitor(spark, data_dir)
    assert_matches_sql(result_df, "log_files_monitor", data_dir)
    assert sum(row.cnt for row in result_df.collect()) == len(lines)
    assert collect_sorted_rows(result_df.filter("feed = 'logins'").drop("feed")) == [
        (3600, "counted", 1),
        (3600, "late", 1),
        (7200, "counted", 3),
    ]


def test_empty_input_produces_no_rows(spark, tmp_path):
    assert log_files_monitor(spark, write_logs(tmp_path, {LOG_LINES: []})).count() == 0


def test_each_feed_finalizes_hourly_windows_once_across_runs(spark, tmp_path, capsys):
    store = Store(spark, str(tmp_path / "output"))

    def run_monitor(
        file_name: str, receipts: str, orders: str, *options: str
    ) -> list[str]:
        for feed, text in (("receipts", receipts), ("orders", orders)):
            (tmp_path / feed).mkdir(exist_ok=True)
            (tmp_path / feed / file_name).write_text(text)
        feed_args = [f"{feed}={tmp_path / feed}" for feed in ("receipts", "orders")]
        common_args = ["--output", store.root.path, "--receipts-wait-s", "10"]
        main(["run", "log-files-monitor", "--text", *feed_args, *common_args, *options])
        return [line for line in capsys.readouterr().out.splitlines() if "> " in line]

    assert run_monitor("1.log", "a,card,5\nb,card,3609\n", "1,pay,a,5\nbroken\n") == []
    closed_windows = run_monitor(
        "2.log", "c,card,6\nd,card,3610\ne,card,7\n", "2,pay,b,6\n"
    )
    assert closed_windows == ['receipts> {"window_end":3600,"cnt":2}']
    assert collect_sorted_rows(store.read("open_hours")) == [
        ("orders", 3600, 2),
        ("receipts", 7200, 2),
    ]
    assert run_monitor("3.log", "f,card,8\n", "", "--final") == [
        'orders> {"window_end":3600,"cnt":2}',
        'receipts> {"window_end":7200,"cnt":2}',
    ]
    assert collect_sorted_rows(store.read("late"), "line") == [
        ("e,card,7",),
        ("f,card,8",),
    ]
    assert collect_sorted_rows(store.read("rejects"), "line", "reason") == [
        ("broken", "too few fields")
    ]
    assert store.read("open_hours").count() == 0

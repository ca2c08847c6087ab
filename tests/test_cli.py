import pytest
from pyspark.sql.streaming import StreamingQuery

from eventlens import catalog
from eventlens.cli import build_parser, main
from eventlens.sinks.store import Store
from eventlens.sources.feeds import FEEDS
from eventlens.sources.logs import AD_CLICKS, BEHAVIOR, LOG_LINES, LOGINS
from eventlens.streaming.live import LiveJob
from tests.support import MIDNIGHT, numbered, collect_sorted_rows, write_logs
from tests.tangled import tangled_logs

BATCH_JOBS = {
    name: job for name, job in catalog.jobs().items() if not issubclass(job, LiveJob)
}


def test_every_job_has_a_command():
    parser = build_parser()
    for name, job_class in catalog.jobs().items():
        inputs = [log.name for log in job_class.inputs]
        args = parser.parse_args(["run", name, "--input", *inputs, "--output", "out"])
        assert args.job_class is job_class


def test_cli_options_are_passed_as_job_parameters(spark, tmp_path, capsys):
    clicks = numbered([(7, 1, "north", "town", epoch_s) for epoch_s in (10, 20, 30)])
    input_path = AD_CLICKS.path_in(write_logs(tmp_path, {AD_CLICKS: clicks}))
    output_dir = str(tmp_path / "out")
    main(
        [
            "run",
            "ad-blacklist",
            "--input",
            input_path,
            "--output",
            output_dir,
            "--cap",
            "2",
        ]
    )
    capsys.readouterr()
    main(["show", output_dir])
    assert "|blacklist|7      |1    |1970-01-01|3  |30     |click over 2times.|" in (
        capsys.readouterr().out
    )


def test_live_job_ingests_new_text_files_across_runs(spark, tmp_path):
    log_dir = tmp_path / "logs"
    output_dir = str(tmp_path / "out")
    log_dir.mkdir()
    # Synthetic login lines; the second is deliberately malformed.
    for file_name, lines in [
        ("z.csv", "7,a,fail,100\nuser,ip\n"),
        ("a.csv", "7,b,fail,100\n"),
    ]:
        (log_dir / file_name).write_text(lines)
        main(
            [
                "run",
                "login-fail-pairs",
                "--text",
                f"logins={log_dir}",
                "--output",
                output_dir,
            ]
        )
    store = Store(spark, output_dir)
    warnings_df = store.read("warnings").drop("seq")
    assert collect_sorted_rows(warnings_df) == [
        (7, 100, 100, "login fail 2 times in 2s")
    ]
    assert collect_sorted_rows(store.read("bad_lines"), "line", "reason") == [
        ("user,ip", "too few fields")
    ]


def test_batch_job_ingests_each_file_once_from_multiple_text_feeds(spark, tmp_path):
    orders_path = tmp_path / "o.csv"
    receipts_path = tmp_path / "r.csv"
    output_dir = str(tmp_path / "out")
    # Synthetic order and receipt lines.
    orders_path.write_text("1,create,,90\n1,pay,t1,100\n")
    receipts_path.write_text("t1,card,103\n")
    feed_args = [f"orders={orders_path}", f"receipts={receipts_path}"]
    export_dir = str(tmp_path / "export")
    command = [
        "run",
        "match-payment-lines",
        "--text",
        *feed_args,
        "--output",
        output_dir,
    ]
    main(command)
    main([*command, "--export", export_dir])
    matches_df = spark.read.parquet(export_dir)
    assert collect_sorted_rows(matches_df, "order_id", "pay_s", "receipt_s") == [
        (1, 100, 103)
    ]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_incremental_runs_match_single_full_run(spark, tmp_path, name):
    inputs = BATCH_JOBS[name].inputs
    feeds = [
        feed.name
        for feed in FEEDS.values()
        if feed.log in inputs or LOG_LINES in inputs
    ]

    def write_half(half_index: int) -> None:
        for feed in feeds:
            lines = [
                f"{line or ''}\n"
                for _, line_feed, line in tangled_logs()[LOG_LINES]
                if line_feed == feed
            ]
            batch_lines = (lines[: len(lines) // 2], lines[len(lines) // 2 :])[
                half_index
            ]
            (tmp_path / feed).mkdir(exist_ok=True)
            (tmp_path / feed / f"{half_index}.log").write_text(
                "".join(batch_lines), encoding="utf-8"
            )

    def run_job(output_name: str) -> list[tuple]:
        feed_args = [f"{feed}={tmp_path / feed}" for feed in feeds]
        main(
            ["run", name, "--text", *feed_args, "--output", str(tmp_path / output_name)]
        )
        result_df = BATCH_JOBS[name]().result(Store(spark, str(tmp_path / output_name)))
        # With multiple feeds, sequence numbers depend on file arrival order, so exclude them.
        seq_columns = [
            column for column in result_df.columns if "seq" in column and len(feeds) > 1
        ]
        return collect_sorted_rows(result_df.drop(*seq_columns))

    write_half(0)
    run_job("grown")
    write_half(1)
    full_run_rows = run_job("fresh")
    assert full_run_rows and run_job("grown") == [
        pytest.approx(row, abs=1e-4) for row in full_run_rows
    ]


def test_running_job_prints_changes_for_each_commit(
    spark, tmp_path, capsys, monkeypatch
):
    def process_two_batches(query: StreamingQuery) -> None:
        query.processAllAvailable()
        write_logs(tmp_path, {LOGINS: [(3, 7, "a", "success", 11)]})
        query.processAllAvailable()
        query.stop()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", process_two_batches)
    failed_logins = numbered([(7, "a", "fail", 10), (7, "a", "fail", 12)])
    input_path = LOGINS.path_in(write_logs(tmp_path, {LOGINS: failed_logins}))
    output_dir = tmp_path / "out"
    main(
        [
            "run",
            "login-fail-pairs",
            "--input",
            input_path,
            "--output",
            str(output_dir),
            "--trigger-s=1",
        ]
    )
    warning_lines = [
        line for line in capsys.readouterr().out.splitlines() if "|warnings #" in line
    ]
    assert [line.replace(" ", "").split("|")[1::6] for line in warning_lines] == [
        ["warnings#1", "true"],
        ["warnings#2", "false"],
    ]


def test_query_prints_leaderboards_prefixed_with_query_name(spark, tmp_path, capsys):
    data_dir = write_logs(
        tmp_path, {BEHAVIOR: numbered([(7, 42, 1, "pv", MIDNIGHT - 1)])}
    )
    main(["query", "topn_report", "--data", data_dir])
    assert capsys.readouterr().out.splitlines()[:5] == [
        "topn_report> " + "=" * 35,
        "窗口结束时间：2025-05-31 00:00:00.0",
        "NO 1: 商品ID = 42 热门度 = 1",
        "=" * 35,
        "",
    ]

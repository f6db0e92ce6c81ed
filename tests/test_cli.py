"""Test the CLI on synthetic input files."""

import pytest

from clipledger import cli
from clipledger.jobs.late_reports import StoredLedger, StoredTimeCounts
from clipledger.plans.publishing import RECEIPT_LATE_UPSERT_SQL
from clipledger.sources import tables
from clipledger.streaming.running_tables import MerchantConsumption
from tests.helpers import assert_matches_sql, assert_same_rows, read_lines, write_file
from tests.test_jobs import LEDGER, ONLINE, RECEIPTS


@pytest.fixture
def run(spark, capsys):
    def run_command(*args):
        assert cli.main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert "--output" in capsys.readouterr().out


def test_short_reports_are_printed(run, tmp_path):
    stdout = run(
        "usage-counts",
        "--online",
        write_file(tmp_path / "a.csv.gz", ONLINE),
        "--output",
        tmp_path / "out",
    )
    assert stdout.endswith("usage_top10.txt\n    fixed 3\n    10 1\n    9 1\n")


def test_failed_step_is_reported_by_name_and_exit_status(spark, tmp_path, capsys):
    missing = str(tmp_path / "absent")
    assert (
        cli.main(
            [
                "all",
                "--online",
                missing,
                "--ledger",
                missing,
                "--receipts",
                missing,
                "--output",
                missing,
            ]
        )
        == 1
    )
    assert "step 1, coupon_usage_counts, failed" in capsys.readouterr().err


def test_train_then_score(run, tmp_path):
    ledger = write_file(tmp_path / "a.csv.gz", LEDGER)
    receipts = write_file(tmp_path / "b.csv", RECEIPTS)
    common_args = (
        "--receipts",
        receipts,
        "--model",
        tmp_path / "model",
        "--output",
        tmp_path / "out",
    )
    stdout = run(
        "predict",
        "--ledger",
        ledger,
        "--buckets",
        32,
        "--cutoff",
        "2016-04-01",
        *common_args,
    )
    assert "total_rows: 3\n" in stdout and "validation_auc" in stdout
    run("score", *common_args)
    assert (
        sum(
            not line.startswith("User_id")
            for line in read_lines(tmp_path / "out" / "scores")
        )
        == 2
    )


def test_load_then_query(spark, run, tmp_path):
    run(
        "load-online",
        "--online",
        write_file(tmp_path / "a.csv.gz", ONLINE),
        "--output",
        tmp_path / "data",
    )
    assert "fixed" in run("query", "coupon_usage_top10", "--data", tmp_path / "data")
    run(
        "query",
        "coupon_usage_top10",
        "--data",
        tmp_path / "data",
        "--output",
        tmp_path / "out",
    )
    output_df = spark.read.parquet(str(tmp_path / "out" / "coupon_usage_top10.parquet"))
    assert_same_rows(output_df, [(1, "fixed", 3), (2, "10", 1), (3, "9", 1)])


def test_merge_and_stream_the_same_inbox(spark, run, tmp_path):
    write_file(tmp_path / "inbox" / "a.csv.gz", ONLINE)
    assert (
        run(
            "merge-online",
            "--online",
            tmp_path / "inbox",
            "--output",
            tmp_path / "merged",
        )
        == "new_files: 1\n"
    )
    run(
        "stream",
        "merchant-table",
        "--inbox",
        tmp_path / "inbox",
        "--output",
        tmp_path / "streamed",
    )
    assert MerchantConsumption(spark, str(tmp_path / "streamed")).read().count() == 3


def test_stream_trained_model_scores_files(run, tmp_path):
    write_file(tmp_path / "inbox" / "a.csv.gz", LEDGER)
    run(
        "stream-learning",
        "--inbox",
        tmp_path / "inbox",
        "--output",
        tmp_path / "learned",
    )
    (model,) = (tmp_path / "learned" / "models").iterdir()
    run(
        "score",
        "--receipts",
        write_file(tmp_path / "b.csv", RECEIPTS),
        "--model",
        model,
        "--output",
        tmp_path / "out",
    )
    assert (
        sum(
            not line.startswith("User_id")
            for line in read_lines(tmp_path / "out" / "scores")
        )
        == 2
    )


def test_stream_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(SystemExit, match="cannot read csv"):
        cli.main(
            [
                "stream",
                "receipt-states",
                "--format",
                "csv",
                "--inbox",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )


def test_commands_run_on_data_directory(spark, run, tmp_path, odd_dir):
    for command in (
        "export-offline",
        "typed-ledger",
        "apply-reports",
        "refresh-time-counts",
    ):
        run(command, "--data", odd_dir, "--output", tmp_path / command)
    stdout = run(
        "typed-ledger",
        "--data",
        odd_dir,
        "--output",
        tmp_path / "typed-ledger",
        "--month",
        "2016-05",
    )
    assert stdout.endswith("ledger_month=2016-05\n")
    assert read_lines(tmp_path / "export-offline" / "offline_csv")
    assert not StoredLedger(spark, str(tmp_path / "apply-reports")).read().isEmpty()
    assert (
        not StoredTimeCounts(spark, str(tmp_path / "refresh-time-counts"))
        .read()
        .isEmpty()
    )


def test_snapshot_exports_corrected_ledger_to_data_directory(
    spark, run, tmp_path, odd_dir
):
    args = (
        "snapshot",
        "apply-reports",
        "--from",
        tmp_path / "live",
        "--table",
        "offline_ledger",
        "--output",
        tmp_path,
    )
    with pytest.raises(SystemExit, match="there is no table"):
        run(*args)
    run("apply-reports", "--data", odd_dir, "--output", tmp_path / "live")
    run(*args)
    expected_sql = f"SELECT * EXCLUDE (update_id) FROM ({RECEIPT_LATE_UPSERT_SQL})"
    assert_matches_sql(
        tables.offline_ledger(spark, str(tmp_path)), odd_dir, expected_sql
    )

"""Streaming results match the batch jobs regardless of micro-batch boundaries, including when a batch is replayed."""

from collections import Counter
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clipledger import files, plans
from clipledger.model.features import HOLDOUT_START, received_before
from clipledger.model.fitting import fit
from clipledger.model.logistic import ModelSettings, RedemptionModel
from clipledger.model.vectors import FeatureEncoder
from clipledger.plans import coupons, merchants, sql
from clipledger.plans.features import TRAINING_FEATURES_SQL
from clipledger.sinks.stored import TableStore
from clipledger.sources import tables
from clipledger.sources.schemas import OFFLINE_HEADER
from clipledger.streaming import running_tables, sources
from clipledger.streaming.ingest import LedgerIngest
from clipledger.streaming.late_redemptions import LateRedemptions
from clipledger.streaming.learning import ModelUpdates
from clipledger.streaming.scoring import ReceiptScoring
from clipledger.streaming.writers import STATE_SETTINGS
from tests import brute_force
from tests.helpers import (
    LEDGER_ARROW_SCHEMA,
    UPDATES_ARROW_SCHEMA,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    read_lines,
    run_sql,
    stop,
    to_tuples,
    write_file,
)
from tests.odd_tables import HOT_KEY_ROW, TABLES

LINES = [line for *_, line in TABLES["online_lines"]]


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def write_input_file(input_dir, rows, schema=None):
    file_stem = str(len(list(input_dir.iterdir())))
    if schema is None:
        write_file(input_dir / f"{file_stem}.csv.gz", rows)
    else:
        pq.write_table(
            make_arrow_table(rows, schema), input_dir / f"{file_stem}.parquet"
        )


def remove_last_checkpoint_commit(job_dir):
    """Delete the last checkpoint commit to simulate a crash between writing a batch's output and committing it."""
    commits_dir = Path(job_dir, "checkpoint", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def run_stream_with_restart(job, stream, input_dir, rows, schema=None, *start_args):
    """Stream the rows in two halves with a simulated crash in between, and return the job's output table."""
    write_input_file(input_dir, rows[1::2], schema)
    job.start(stream, *start_args).awaitTermination()
    remove_last_checkpoint_commit(job.folder)
    write_input_file(input_dir, rows[::2], schema)
    job.start(stream, *start_args).awaitTermination()
    return job.read()


def test_usage_counts_and_report_match_batch_sql(spark, odd_dir, inbox, folder):
    counts_df = run_stream_with_restart(
        running_tables.UsageCounts(spark, folder),
        sources.online_text(spark, str(inbox)),
        inbox,
        LINES,
    )
    assert_matches_sql(counts_df, odd_dir, coupons.USAGE_COUNTS_SQL)
    top_coupons = sorted(to_tuples(run_sql(odd_dir, coupons.COUPON_USAGE_TOP10_SQL)))
    assert read_lines(f"{folder}/usage_top10.txt") == [
        f"{coupon} {count}" for _, coupon, count in top_coupons
    ]


def test_running_stream_refreshes_report_and_retains_unchanged_top_coupons(
    spark, inbox, folder
):
    query = running_tables.UsageCounts(spark, folder).start(
        sources.online_text(spark, str(inbox)), every="0 seconds"
    )
    try:
        for used_coupons, expected_report in (
            (["a", "a", "b"], ["a 2", "b 1"]),
            (["b", "b", "c"], ["b 3", "a 2", "c 1"]),
        ):
            files.publish_text(
                spark,
                str(inbox),
                used_coupons[0],
                "".join(f"1,1,1,{coupon},1,1,1\n" for coupon in used_coupons),
            )
            query.processAllAvailable()
            assert read_lines(f"{folder}/usage_top10.txt") == expected_report
        assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()
    assert [spark.conf.get(name, None) for name in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )


def test_report_is_not_published_for_uncommitted_batch(
    spark, inbox, folder, monkeypatch
):
    write_input_file(inbox, LINES)
    monkeypatch.setattr(files, "publish_text", stop)
    with pytest.raises(StreamingQueryException):
        running_tables.UsageCounts(spark, folder).start(
            sources.online_text(spark, str(inbox))
        ).awaitTermination()
    assert not Path(folder, "usage_top10.txt").exists()


def test_merchant_consumption_recovers_from_crash_before_commit(
    spark, odd_dir, inbox, folder, monkeypatch
):
    job = running_tables.MerchantConsumption(spark, folder)
    stream = sources.online_text(spark, str(inbox), 1)
    write_input_file(inbox, LINES[:700])
    write_input_file(inbox, LINES[700:])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "publish_text", stop)
        job.start(stream).awaitTermination()
    assert job.read().isEmpty()
    query = job.start(stream)
    query.awaitTermination()
    assert query.lastProgress.batchId == 1
    ratio_expr = "positive / nullif(negative + normal + positive, 0) AS pos_ratio"
    assert_matches_sql(
        job.read(),
        odd_dir,
        f"SELECT *, {ratio_expr} FROM ({merchants.CONSUMPTION_SQL})",
    )


def test_stream_fails_when_tables_are_ahead_of_checkpoint(spark, inbox, folder):
    write_file(
        Path(folder, "commits", "000000000005.json"), ['{"version": 5, "parts": {}}']
    )
    write_input_file(inbox, LINES)
    with pytest.raises(
        StreamingQueryException, match="at batch 0, but its tables at 5"
    ):
        running_tables.UsageCounts(spark, folder).start(
            sources.online_text(spark, str(inbox))
        ).awaitTermination()


def test_coupon_time_shares_match_batch_sql(spark, odd_dir, inbox, folder):
    job = running_tables.CouponTimeShares(spark, folder)
    stream = sources.offline_parquet(spark, str(inbox))
    shares_df = run_stream_with_restart(
        job, stream, inbox, TABLES["offline_ledger"], LEDGER_ARROW_SCHEMA
    )
    assert_matches_sql(shares_df, odd_dir, coupons.COUPON_TIME_DISTRIBUTION_TOTAL_SQL)


def test_weekly_activity_counts_events_per_merchant_and_week(
    spark, odd_dir, inbox, folder
):
    event_counts = Counter()
    for row in run_sql(
        odd_dir, f"FROM {sql.DATED_LEDGER} WHERE merchant_id IS NOT NULL"
    ).to_pylist():
        coupon_event_dates = {0: row["received_on"], 1: row["used_on"]}
        for event_type, day in (
            {2: row["used_on"]} if row["coupon_id"] is None else coupon_event_dates
        ).items():
            if day:
                event_counts[
                    (row["merchant_id"], day - timedelta(day.weekday())), event_type
                ] += 1
    expected = {
        (*key, *(event_counts[key, event_type] for event_type in range(3)))
        for key, _ in event_counts
    }
    job = running_tables.WeeklyActivity(spark, folder)
    stream = sources.offline_parquet(spark, str(inbox))
    assert_same_rows(
        run_stream_with_restart(
            job, stream, inbox, TABLES["offline_ledger"], LEDGER_ARROW_SCHEMA
        ),
        expected,
    )


def test_receipt_states_track_latest_update_and_report_count(spark, inbox, folder):
    expected_states, report_counts = {}, Counter()
    for update_id, _, *row in sorted(
        set(TABLES["offline_updates"]), key=lambda report: (report[1], report[0])
    ):
        if None not in (key := (*row[:3], row[5])):
            report_counts[key] += 1
            expected_states[key] = (
                *key,
                update_id,
                row[3],
                row[4],
                row[6],
                report_counts[key],
            )
    job = running_tables.ReceiptStates(spark, folder)
    stream = sources.late_reports(spark, str(inbox))
    assert_same_rows(
        run_stream_with_restart(
            job, stream, inbox, TABLES["offline_updates"], UPDATES_ARROW_SCHEMA
        ),
        expected_states.values(),
    )


def test_ingest_appends_valid_rows_and_quarantines_invalid_rows(spark, inbox, folder):
    # Synthetic lines; the leading header is repeated so that each input file starts with one.
    lines = [OFFLINE_HEADER] * 2 + [
        '1,2,"a,b",x,far,20160229,null',
        "1,2,3,4,5,20160230,",
        "1,2",
        OFFLINE_HEADER,
    ]
    job = LedgerIngest(spark, folder)
    assert job.read().isEmpty()
    valid_df = run_stream_with_restart(
        job, sources.offline_csv(spark, str(inbox)), inbox, lines
    )
    assert_same_rows(
        valid_df,
        [
            ("1", "2", "a,b", "x", "far", date(2016, 2, 29), None),
            ("1", "2", *[None] * 5),
        ],
    )
    quarantined_header = (*OFFLINE_HEADER.split(","), ["date_received", "date_used"])
    assert_same_rows(
        job.read_quarantine(),
        [(*"12345", "20160230", None, ["date_received"]), quarantined_header],
    )


def test_late_redemptions_match_regardless_of_arrival_order(
    spark, tmp_path, inbox, folder
):
    reports_inbox = tmp_path / "reports"
    reported_at = TABLES["offline_updates"][0][1]
    reports_inbox.mkdir()
    hot_key_receipt = HOT_KEY_ROW[:6]
    late_receipt = ("2", *HOT_KEY_ROW[1:6])
    null_key_receipt = (None, *HOT_KEY_ROW[1:6])
    in_window_report = (1, reported_at, *hot_key_receipt, "20160525")
    early_report = (2, reported_at, *late_receipt, "20160510")
    unmatched_reports = [
        (3, reported_at, *hot_key_receipt, "20160526"),
        (4, reported_at, *hot_key_receipt, None),
        (5, reported_at, *null_key_receipt, "20160511"),
    ]
    job = LateRedemptions(spark, folder)
    streams = sources.offline_parquet(spark, str(inbox)), sources.late_reports(
        spark, str(reports_inbox)
    )

    for _ in range(3):
        write_input_file(
            inbox,
            [HOT_KEY_ROW] * 10
            + [(*hot_key_receipt, "20160511"), (*null_key_receipt, None)],
            LEDGER_ARROW_SCHEMA,
        )
    write_input_file(
        reports_inbox, [early_report, *unmatched_reports], UPDATES_ARROW_SCHEMA
    )
    job.start(*streams).awaitTermination()
    assert job.read().isEmpty()
    write_input_file(inbox, [(*late_receipt, None), HOT_KEY_ROW], LEDGER_ARROW_SCHEMA)
    write_input_file(
        reports_inbox,
        [in_window_report, in_window_report, early_report],
        UPDATES_ARROW_SCHEMA,
    )
    job.start(*streams).awaitTermination()
    remove_last_checkpoint_commit(folder)
    job.start(*streams).awaitTermination()
    expected = [(1, "1", "1", "1", "20160510", "20160525", 15)] * 31 + [
        (2, "2", "1", "1", "20160510", "20160510", 0)
    ]
    assert_same_rows(job.read(), expected)


@pytest.mark.parametrize("reports_first", [True, False])
def test_late_redemptions_match_batch_join(
    spark, tmp_path, odd_dir, folder, many_partitions, reports_first
):
    inputs = [
        ("ledger", TABLES["offline_ledger"], LEDGER_ARROW_SCHEMA),
        ("reports", TABLES["offline_updates"], UPDATES_ARROW_SCHEMA),
    ]
    for name, *_ in inputs:
        (tmp_path / name).mkdir()
    job = LateRedemptions(spark, folder)
    streams = sources.offline_parquet(
        spark, f"{tmp_path}/ledger"
    ), sources.late_reports(spark, f"{tmp_path}/reports")
    for name, rows, schema in [inputs[1], *inputs] if reports_first else inputs:
        write_input_file(tmp_path / name, rows, schema)
        job.start(*streams).awaitTermination()
    reference_sql = f"""
        SELECT update_id, user_id, merchant_id, coupon_id, date_received, report.date_used,
               ({sql.parse_date("report.date_used")} - {sql.parse_date("date_received")})::INTEGER AS delay_days
        FROM (SELECT DISTINCT * FROM offline_updates) AS report
        JOIN offline_ledger AS booked USING (user_id, merchant_id, coupon_id, date_received)
        WHERE booked.date_used IS NULL AND delay_days BETWEEN 0 AND 15"""
    assert not job.read().isEmpty()
    assert_matches_sql(job.read(), odd_dir, reference_sql)


def test_late_redemptions_batch_reads_only_matching_date_partition(
    spark, tmp_path, inbox, folder, monkeypatch
):
    (reports_inbox := tmp_path / "reports").mkdir()
    reported_at = TABLES["offline_updates"][0][1]
    expected = []
    scanned_files = []
    original_read = TableStore.read
    monkeypatch.setattr(
        TableStore,
        "read",
        lambda *args: scanned_files.extend((df := original_read(*args)).inputFiles())
        or df,
    )
    job = LateRedemptions(spark, folder)
    streams = sources.offline_parquet(spark, str(inbox)), sources.late_reports(
        spark, str(reports_inbox)
    )
    for batch_id in range(20):
        day = f"2016051{batch_id % 10}"
        if batch_id % 2 == batch_id // 10:
            write_input_file(
                inbox, [(*HOT_KEY_ROW[:5], day, None)] * 2, LEDGER_ARROW_SCHEMA
            )
        else:
            write_input_file(
                reports_inbox,
                [(batch_id, reported_at, *HOT_KEY_ROW[:5], day, day)],
                UPDATES_ARROW_SCHEMA,
            )
            expected += [(batch_id, *HOT_KEY_ROW[:3], day, day, 0)] * 2
        scanned_files.clear()
        job.start(*streams).awaitTermination()
        assert [path.split("/")[-2] for path in scanned_files] == [f"part={day}"] * (
            batch_id // 10
        )
    assert_same_rows(job.read(), expected)


def test_scoring_reuses_initial_model_and_matches_batch_predictions(
    spark, odd_dir, inbox, folder
):
    model = fit(
        plans.training_features(spark, odd_dir),
        ModelSettings(FeatureEncoder(buckets=64)),
    )
    job = ReceiptScoring(spark, folder)
    stream = sources.offline_parquet(spark, str(inbox))
    get_model_once = [model].pop
    predictions_df = run_stream_with_restart(
        job,
        stream,
        inbox,
        TABLES["offline_unlabelled"],
        LEDGER_ARROW_SCHEMA.remove(6),
        get_model_once,
    )
    assert_same_rows(
        predictions_df,
        model.predict(tables.offline_unlabelled(spark, odd_dir)).drop("merchant_id"),
    )


def test_incremental_model_holdout_auc_is_at_least_refit_auc(
    spark, sample_dir, inbox, folder
):
    rows = to_tuples(
        run_sql(sample_dir, "FROM offline_ledger WHERE date_received < '20160601'")
    )
    job = ModelUpdates(spark, folder)
    stream = sources.offline_parquet(spark, str(inbox))
    write_input_file(inbox, [(None,) * 7], LEDGER_ARROW_SCHEMA)
    job.start(stream).awaitTermination()
    first_metrics, second_metrics = sorted(
        run_stream_with_restart(job, stream, inbox, rows, LEDGER_ARROW_SCHEMA).collect()
    )

    train_rows = run_sql(
        sample_dir, f"FROM ({TRAINING_FEATURES_SQL}) WHERE date_received < '20160601'"
    ).to_pylist()
    assert (
        first_metrics.batch_no,
        second_metrics.batch_no,
        first_metrics.receipts + second_metrics.receipts,
    ) == (1, 2, len(train_rows))
    assert (
        first_metrics.auc == 0.5
        and second_metrics.auc > 0.7
        and second_metrics.log_loss < 0.45
    )
    holdout_df = plans.training_features(spark, sample_dir).filter(
        ~received_before(HOLDOUT_START)
    )
    holdout_rows = job.model().score(holdout_df).toArrow().to_pylist()
    labels = brute_force.get_labels(holdout_rows)
    probabilities = [row["probability"] for row in holdout_rows]
    for id_columns in (tuple(brute_force.ID_PREFIXES), ()):
        refit_probabilities = brute_force.fit(train_rows, ids=id_columns).probabilities(
            holdout_rows
        )
        assert brute_force.auc(probabilities, labels) >= brute_force.auc(
            refit_probabilities, labels
        )
    assert sum(probabilities) / len(probabilities) == pytest.approx(
        labels.mean(), abs=0.03
    )


def test_chronological_updates_reach_refit_auc_without_reloading_model(
    spark, odd_dir, inbox, folder, monkeypatch
):
    monkeypatch.setattr(RedemptionModel, "load", stop)
    job = ModelUpdates(spark, folder)
    stream = sources.offline_parquet(spark, str(inbox))
    period_rows = []
    for start_date, end_date in (
        ("", "20160315"),
        ("20160315", "20160515"),
        ("20160515", "20160701"),
    ):
        date_filter = (
            f"WHERE date_received >= '{start_date}' AND date_received < '{end_date}'"
        )
        period_rows.append(
            run_sql(
                odd_dir, f"FROM ({TRAINING_FEATURES_SQL}) {date_filter}"
            ).to_pylist()
        )
        write_input_file(
            inbox,
            to_tuples(run_sql(odd_dir, f"FROM offline_ledger {date_filter}")),
            LEDGER_ARROW_SCHEMA,
        )
        job.start(stream).awaitTermination()
    _, second_metrics, third_metrics = sorted(job.read().collect())
    for metrics, train_rows, eval_rows in (
        (second_metrics, period_rows[0], period_rows[1]),
        (third_metrics, period_rows[0] + period_rows[1], period_rows[2]),
    ):
        assert metrics.auc >= brute_force.auc(
            brute_force.fit(train_rows).probabilities(eval_rows),
            brute_force.get_labels(eval_rows),
        )


def test_warm_start_learns_new_merchants_and_preserves_other_bucket_weights(
    spark, odd_dir, inbox, folder
):
    initial_model = fit(
        plans.training_features(spark, odd_dir),
        ModelSettings(FeatureEncoder(buckets=512)),
    )
    job = ModelUpdates(spark, folder, initial_model)
    stream = sources.offline_parquet(spark, str(inbox))
    assert job.model() is initial_model
    date_used_by_merchant = {"liked": "20160702", "ignored": None}
    rows = [
        (None, merchant, "new", "0.9", "1", "20160701", date_used)
        for merchant, date_used in date_used_by_merchant.items()
    ]
    run_stream_with_restart(
        job, stream, inbox, sorted(rows * 20, key=str), LEDGER_ARROW_SCHEMA
    )

    updated_model = job.model()
    weight_deltas = updated_model.bucket_weights - initial_model.bucket_weights
    redeemed_bucket, unredeemed_bucket = (
        brute_force.hash_bucket("merchant_id", merchant, 512)
        for merchant in date_used_by_merchant
    )
    assert (
        weight_deltas[redeemed_bucket] > 0.5 and weight_deltas[unredeemed_bucket] < -0.5
    )
    assert set(weight_deltas.nonzero()[0]) <= {
        redeemed_bucket,
        unredeemed_bucket,
        brute_force.hash_bucket("coupon_id", "new", 512),
    }
    assert (updated_model.rows, updated_model.positives) == (
        initial_model.rows + 40,
        initial_model.positives + 20,
    )

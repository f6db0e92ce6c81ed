"""Test the batch jobs end to end on synthetic input files."""

from datetime import date
from pathlib import Path

import pytest

from clipledger.jobs import full_run, loading, online_reports
from clipledger.jobs.delivery_gate import admit_files
from clipledger.jobs.predictions import run_predictions, run_scoring
from clipledger.jobs.time_distribution import run_time_distribution
from clipledger.model.logistic import ModelSettings, RedemptionModel
from clipledger.model.vectors import FeatureEncoder
from clipledger.plans.features import SCORING_FEATURES_SQL, TRAINING_FEATURES_SQL
from clipledger.sinks.outputs import write_offline_csv
from clipledger.sources import tables
from clipledger.sources.offline import read_offline_csv
from clipledger.sources.schemas import OFFLINE_HEADER, ONLINE_HEADER
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    make_ledger_df,
    read_lines,
    read_part_files,
    run_sql,
    to_tuples,
    write_file,
)

ONLINE = [
    ONLINE_HEADER,
    *["1,10,1,fixed,fixed,20160101,20160101"] * 3,
    "2,0010,2,9,0.9,20160101,null",
    "3,9,1,9,0.9,20160101,whenever",
    "3,x,1,10,0.9,20160101,20160105",
    "4,9,1,null,null,null,20160102",
    "4,9,1,null,null,null,20160103",
    "5,-1,0,null,null,null,null",
    ONLINE_HEADER,
    "6,9,1,9",
]
LEDGER = [
    OFFLINE_HEADER,
    "1,1,9,0.9,1,20160101,20160110",
    "1,1,9,0.9,1,null,20160211",
    "2,1,9,20:5,null,20160301,20160320",
    "2,2,10,20:5,3,20160320,20160321",
    "3,2,10,30:,far,20160401,20160431",
    "3,2,null,null,0,null,20160401",
    "4,2,11,20:5,10,20160402,null",
]
RECEIPTS = [
    OFFLINE_HEADER.removesuffix(",Date"),
    "1,1,9,0.9,1,20160701",
    "null,7,12,abc:3,x,soon",
    "1,1,null,null,1,null",
]


@pytest.fixture
def online(tmp_path):
    return write_file(tmp_path / "online.csv.gz", ONLINE)


@pytest.fixture
def out(spark, tmp_path):
    yield tmp_path / "out"
    spark.sql(f"DROP TABLE IF EXISTS {online_reports.MERCHANT_TABLE}")


def test_usage_reports_overwrite_previous_output(spark, tmp_path, online, out):
    previous_input = write_file(
        tmp_path / "earlier.csv", [f"1,1,1,{coupon},1,1,1" for coupon in range(30)]
    )
    online_reports.run_usage_counts(spark, previous_input, str(out))
    result = online_reports.run_usage_counts(spark, online, str(out))
    assert_same_rows(result.rows, [("fixed", 3), ("9", 1), ("10", 1)])
    assert (
        read_lines(out / "usage_counts")
        == read_lines(out / "usage_top10.txt")
        == ["fixed 3", "10 1", "9 1"]
    )


def test_long_outputs_stay_sorted_across_part_files(
    spark, tmp_path, out, many_partitions
):
    lines = [f"1,{n},1,c{n},1,1,1" for n in range(1, 61) for _ in range(n)]
    path = write_file(tmp_path / "online.csv.gz", lines)
    online_reports.run_usage_counts(spark, path, str(out))
    online_reports.run_merchant_table(spark, path, str(out))
    assert len(read_part_files(out / "usage_counts")) > 1
    assert read_lines(out / "usage_counts") == [f"c{n} {n}" for n in range(60, 0, -1)]
    assert read_lines(out / "usage_top10.txt") == read_lines(out / "usage_counts")[:10]
    parts = read_part_files(out / "consumption_csv")
    assert {part[0] for part in parts} == {"Merchant_id,Negative,Normal,Positive"}
    assert [line for part in parts for line in part[1:]] == [
        f"{n},0,0,{n}" for n in range(1, 61)
    ]
    assert len(read_lines(out / "consumption_head10.txt")) == 10


def test_merchant_table(spark, online, out):
    for _ in range(2):
        online_reports.run_merchant_table(spark, online, str(out))
    table = spark.table("online_consumption_table")
    assert (
        table.schema.simpleString()
        == "struct<merchant_id:int,negative:bigint,normal:bigint,positive:bigint>"
    )
    assert_same_rows(table, [(-1, 0, 0, 0), (9, 0, 2, 1), (10, 1, 0, 3)])
    assert read_lines(out / "consumption_head10.txt") == [
        "-1 0 0 0",
        "9 0 2 1",
        "10 1 0 3",
    ]


def test_positive_ratio_reads_catalog_and_falls_back_to_parquet(
    spark, tmp_path, online, out
):
    online_reports.run_merchant_table(spark, online, str(out))
    online_reports.run_positive_ratio(spark, str(tmp_path / "elsewhere"))
    spark.sql("DROP TABLE online_consumption_table")
    result = online_reports.run_positive_ratio(spark, str(out))
    assert to_tuples(result.rows) == [(10, 0.75, 3, 4), (9, 1 / 3, 1, 3)]
    for output_dir in (tmp_path / "elsewhere", out):
        assert read_lines(output_dir / "ratio_top10.txt") == [
            "10 0.750000 3 4",
            "9 0.333333 1 3",
        ]


def test_time_distribution_sorts_lexicographically_and_rounds_half_up(
    spark, tmp_path, out
):
    rounding_ties = [
        "1,1,half,1,1,null,20160101",
        *["1,1,half,1,1,null,20160131"] * 127,
    ]
    run_time_distribution(
        spark, write_file(tmp_path / "ledger.csv.gz", LEDGER + rounding_ties), str(out)
    )
    expected = [
        "10 0.0 0.0 1.0",
        "9 0.333333 0.666667 0.0",
        "half 0.007813 0.0 0.992188",
    ]
    assert read_lines(out / "time_distribution") == expected


def test_predictions_match_reference_fit_and_saved_model(spark, tmp_path, odd_dir, out):
    ledger = write_offline_csv(
        tables.offline_ledger(spark, odd_dir), str(tmp_path / "ledger")
    ).path
    receipts = write_offline_csv(
        tables.offline_unlabelled(spark, odd_dir), str(tmp_path / "receipts")
    ).path
    model_dir = str(tmp_path / "model")
    settings = ModelSettings(FeatureEncoder(buckets=512))
    result = run_predictions(
        spark,
        ledger,
        receipts,
        str(out),
        model_dir=model_dir,
        settings=settings,
        multiline=True,
    )

    training, scoring = (
        run_sql(odd_dir, sql).to_pylist()
        for sql in (TRAINING_FEATURES_SQL, SCORING_FEATURES_SQL)
    )
    expected = brute_force.fit(training, width=512).probabilities(scoring)
    assert sorted(row[-1] for row in to_tuples(result.rows)) == pytest.approx(
        sorted(expected), abs=0.005
    )
    assert (
        result.metrics["total_rows"] == len(training)
        and result.metrics["validation_auc"] > 0.7
    )
    assert {part[0] for part in read_part_files(out / "predictions")} == {
        "User_id,Coupon_id,Date_received,Probability"
    }
    keys = [(row["user_id"], row["coupon_id"], row["date_received"]) for row in scoring]
    assert_same_rows(result.outputs["predictions"].records.drop("Probability"), keys)
    assert (
        len(read_part_files(receipts)) == 1 < len(read_part_files(out / "predictions"))
    )

    scoring_result = run_scoring(spark, model_dir, receipts, str(out))
    assert_same_rows(scoring_result.rows.drop("merchant_id"), result.rows)
    assert (
        read_part_files(out / "scores")[0][0]
        == "User_id,Merchant_id,Coupon_id,Date_received,Probability"
    )


def test_invalid_headers_fail_before_overwriting_output(spark, tmp_path, out):
    existing = [
        write_file(out / name / "part-0", ["good"])
        for name in ("time_distribution", "predictions", "scores")
    ]
    ledger = write_file(tmp_path / "ledger.csv", LEDGER)
    receipts = write_file(tmp_path / "undated.csv", RECEIPTS)
    reordered = write_file(
        tmp_path / "swapped.csv", [",".join(reversed(OFFLINE_HEADER.split(",")))]
    )
    RedemptionModel.constant(ModelSettings(FeatureEncoder(buckets=16))).save(
        spark, str(tmp_path / "model")
    )
    for job, *inputs in (
        (run_time_distribution, receipts),
        (run_time_distribution, [ledger, reordered]),
        (run_predictions, [ledger, receipts], receipts),
        (run_predictions, ledger, [receipts, reordered]),
        (run_scoring, str(tmp_path / "model"), reordered),
    ):
        with pytest.raises(
            Exception, match="header (lacks Date|of .* does not have the columns)"
        ):
            job(spark, *inputs, str(out))
    assert list(map(read_lines, existing)) == [["good"]] * 3


def test_admit_files_routes_each_file_by_its_header(spark, tmp_path, out):
    reordered_header = (
        'DATE,Till,"date_received",Distance,Discount_rate,Coupon_id,Merchant_id,User_id'
    )
    contents = {
        "week 1+2.csv.gz": LEDGER,
        "reordered.csv": [reordered_header, "7,x,6,5,4,3,2,1", " ", "null,x,6,5,4,3"],
        "july.csv": RECEIPTS,
        "date twice.csv": [f"{OFFLINE_HEADER},date"],
        "padded.csv": [
            OFFLINE_HEADER.replace(",Distance", ", Distance").replace(
                "User_id", "Coupon_id"
            ),
            "1,2,3",
        ],
        "blank.csv": ["", OFFLINE_HEADER],
        "empty.csv": [],
    }
    paths = {
        name: write_file(tmp_path / "inbox" / name, lines)
        for name, lines in contents.items()
    }
    result = admit_files(spark, str(tmp_path / "inbox"), str(out))
    expected = [
        ("week 1+2.csv.gz", "ledger", [], 7, 5, 5),
        ("reordered.csv", "ledger", [], 2, 2, 1),
        ("july.csv", "scoring", ["Date"], 3, 2, None),
        ("date twice.csv", "scoring", ["Date"], 0, 0, None),
        ("padded.csv", "refused", ["User_id", "Coupon_id", "Distance"], 1, None, None),
        ("blank.csv", "refused", OFFLINE_HEADER.split(","), 1, None, None),
        ("empty.csv", "refused", OFFLINE_HEADER.split(","), 0, None, None),
    ]
    assert_same_rows(result.rows, expected)
    assert_same_rows(
        result.outputs["refused_files"].records,
        [(row[0], row[2]) for row in expected[4:]],
    )
    scoring_df = read_offline_csv(spark, paths["july.csv"]).drop("date_used")
    assert_same_rows(tables.offline_unlabelled(spark, str(out)), scoring_df)

    rerun_result = admit_files(spark, paths["padded.csv"], str(out))
    assert rerun_result.metrics == {
        "ledger_files": 0,
        "scoring_files": 0,
        "refused_files": 1,
    }
    accepted = [
        *to_tuples(read_offline_csv(spark, paths["week 1+2.csv.gz"])),
        "1234567",
        (None, None, *"3456", None),
    ]
    assert_same_rows(tables.offline_ledger(spark, str(out)), accepted)
    assert tables.offline_unlabelled(spark, str(out)).isEmpty()


def test_full_run_stops_on_failure_and_completes_on_rerun(spark, tmp_path, online, out):
    inputs = (
        online,
        str(tmp_path / "ledger.csv.gz"),
        write_file(tmp_path / "receipts.csv", RECEIPTS),
    )
    with pytest.raises(
        full_run.StepFailedError, match="step 3, coupon_time_distribution"
    ):
        full_run.run_all(spark, *inputs, str(out))
    assert (out / "consumption_head10.txt").exists() and not (
        out / "ratio_top10.txt"
    ).exists()

    write_file(tmp_path / "ledger.csv.gz", LEDGER)
    result = full_run.run_all(spark, *inputs, str(out))
    assert to_tuples(result.rows) == [
        ("usage_counts", 1, "coupon_usage_counts", 3),
        ("usage_top10", 1, "coupon_usage_counts", 3),
        ("consumption_table", 2, "merchant_consumption_table", 3),
        ("consumption_csv", 2, "merchant_consumption_table", 3),
        ("consumption_head10", 2, "merchant_consumption_table", 3),
        ("time_distribution", 3, "coupon_time_distribution", 2),
        ("ratio_top10", 4, "merchant_positive_ratio_top10", 2),
        ("predictions", 5, "redemption_predictions", 2),
    ]
    assert all(Path(output.path).exists() for output in result.outputs.values())


def test_loaded_online_ledger_can_be_read_back(spark, online, out):
    for _ in range(2):
        result = loading.load_online(spark, online, str(out))
    assert result.rows.count() == 9
    assert to_tuples(result.outputs["quarantine"].records) == [
        ("online.csv.gz", "6,9,1,9")
    ]
    assert_same_rows(tables.online_ledger(spark, str(out)), result.rows)


def test_load_offline_writes_csv_files_as_tables(spark, tmp_path, out):
    loading.load_offline(
        spark, write_file(tmp_path / "ledger.csv.gz", LEDGER), str(out)
    )
    loading.load_offline(
        spark,
        write_file(tmp_path / "new.csv", RECEIPTS),
        str(out),
        table="offline_unlabelled",
    )

    def parse_csv_rows(lines):
        return [
            [None if field == "null" else field for field in line.split(",")]
            for line in lines[1:]
        ]

    assert_same_rows(tables.offline_ledger(spark, str(out)), parse_csv_rows(LEDGER))
    assert_same_rows(
        tables.offline_unlabelled(spark, str(out)), parse_csv_rows(RECEIPTS)
    )


def test_typed_ledger_quarantines_invalid_rows_and_overwrites_single_month_partition(
    spark, out
):
    may = ("1", "1", "c", "x", " 2", "20160531", "20160601")
    june = ("1", "1", None, None, None, None, "20160602")
    invalid = [
        ("2", "1", "c", None, "far", "20160531", "2016"),
        ("3", "1", "c", None, "1", "", None),
    ]
    for _ in range(2):
        result = loading.store_typed_ledger(
            make_ledger_df(spark, [may, june, june, (None,) * 7, *invalid]), str(out)
        )
    typed_may = (
        "1",
        "1",
        "c",
        "x",
        2.0,
        date(2016, 5, 31),
        date(2016, 6, 1),
        "positive",
        "2016-05",
    )
    typed_june = (
        "1",
        "1",
        None,
        None,
        None,
        None,
        date(2016, 6, 2),
        "normal",
        "2016-06",
    )
    typed_null_row = (*[None] * 7, "neither", "none")
    assert_same_rows(result.rows, [typed_may, typed_june, typed_june, typed_null_row])
    quarantined = [
        (*invalid[0], ["distance", "date_used"]),
        (*invalid[1], ["date_received"]),
    ]
    assert_same_rows(result.outputs["quarantine"].records, quarantined)

    loading.replace_typed_month(
        make_ledger_df(spark, [may, may, june]), str(out), "2016-06"
    )
    loading.replace_typed_month(make_ledger_df(spark, [may]), str(out), "none")
    assert_same_rows(
        spark.read.parquet(str(out / "typed_ledger.parquet")), [typed_may, typed_june]
    )

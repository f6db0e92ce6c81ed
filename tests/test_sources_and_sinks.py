"""Tests for file sources and sinks. All input lines are synthetic, and some are intentionally malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clipledger import files
from clipledger.jobs.loading import export_offline
from clipledger.sinks.outputs import write_offline_csv, write_partition
from clipledger.sources import tables
from clipledger.sources.offline import read_offline_csv
from clipledger.sources.online import (
    list_online_files,
    parse_online_lines,
    read_online_lines,
    filter_short_lines,
)
from clipledger.sources.schemas import OFFLINE_HEADER, ONLINE_HEADER
from clipledger.streaming import sources, writers
from tests.helpers import (
    assert_same_rows,
    make_ledger_df,
    read_part_files,
    session_settings,
    to_tuples,
    write_file,
)


def padded(*cells):
    return (*cells, *[None] * (7 - len(cells)))


@pytest.mark.parametrize("name", ["online.csv", "week 1+2 [50%].csv.gz"])
def test_online_lines_are_split_at_every_comma(spark, tmp_path, name):
    lines = [
        ONLINE_HEADER,
        "1, 12 ,1,fixed,fixed,20160101,20160102",
        ONLINE_HEADER,
        'null,12.0,0,"null",, null ,null',
        '3,4,1,"a,b",0.9,20160101,20160102,more',
        "1,2,3,4,5,6",
        "",
    ]
    write_file(tmp_path / name, lines)
    (file_info,) = list_online_files(spark, str(tmp_path)).collect()
    lines_df = read_online_lines(spark, file_info.path)
    assert file_info.file_name == name
    assert to_tuples(parse_online_lines(lines_df)) == [
        ("1", 12, "1", "fixed", "fixed", "20160101", "20160102"),
        (None, None, "0", '"null"', "", " null ", None),
        ("3", 4, "1", '"a', 'b"', "0.9", "20160101"),
    ]
    assert to_tuples(filter_short_lines(lines_df)) == [
        (name, "1,2,3,4,5,6"),
        (name, ""),
    ]


@pytest.mark.parametrize("name", ["ledger.csv", "ledger.csv.gz"])
def test_csv_field_parsing(spark, tmp_path, name):
    cases = {
        'null,"null", null ,,"",NULL,007': (
            None,
            None,
            " null ",
            None,
            "",
            "NULL",
            "007",
        ),
        '"a,b"," c ",券,"say ""hi"""': padded("a,b", " c ", "券", 'say "hi"'),
        "1,2,3,4,5,6,7,8,9": tuple("1234567"),
        ",".join("1234567" * 4000): tuple("1234567"),
        f"#1,{'x' * 100_000}": padded("#1", "x" * 100_000),
        ",": padded(),
        OFFLINE_HEADER: tuple(OFFLINE_HEADER.split(",")),
    }
    path = write_file(tmp_path / name, [OFFLINE_HEADER, "", "   ", *cases])
    assert to_tuples(read_offline_csv(spark, path)) == list(cases.values())


@pytest.mark.parametrize("as_stream", [False, True], ids=["batch", "stream"])
def test_reads_one_row_per_line_except_header_and_space_only_lines(
    spark, tmp_path, as_stream
):
    input_dir = tmp_path / "inbox"
    long_line = ",".join("1234567" * 150_000)
    write_file(input_dir / "tab.csv", [OFFLINE_HEADER, "\t", "1,a\rb,3"])
    write_file(
        input_dir / "crlf.csv.gz",
        [f"{OFFLINE_HEADER}\r", '1,2,3,4,5,6,"7"\r', " \r", "8,null\r"],
    )
    write_file(input_dir / "blank.csv", ["", "after an empty line"])
    write_file(input_dir / "spaces.csv", ["  ", "", "after spaces"])
    write_file(
        input_dir / "long.csv",
        [long_line, long_line, f'"q",{long_line}', f'"{"x," * 100_000}"'],
    )
    if as_stream:
        writers.start_append_stream(
            sources.offline_csv(spark, str(input_dir)), str(tmp_path), "rows", None
        ).awaitTermination()
    df = (
        spark.read.parquet(str(tmp_path / "rows"))
        if as_stream
        else read_offline_csv(spark, str(input_dir))
    )
    user_ids = ["\t", "8", "after an empty line", "after spaces", "x," * 100_000]
    assert_same_rows(
        df,
        [
            *map(padded, user_ids),
            padded("1", "a\rb", "3"),
            *map(tuple, ["1234567"] * 2 + ["q123456"]),
        ],
    )
    assert df.filter("user_id LIKE 'after%'").count() == 2


def test_file_split_across_partitions_skips_only_first_line(spark, tmp_path):
    path = write_file(
        tmp_path / "ledger.csv", [f"{number}\r" for number in range(2000)]
    )
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "1001",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, spark_conf):
        df = read_offline_csv(spark, path)
        assert df.rdd.getNumPartitions() > 5
        assert_same_rows(df, [padded(str(number)) for number in range(1, 2000)])


def test_unbalanced_quote_does_not_corrupt_other_rows(spark, tmp_path):
    path = write_file(
        tmp_path / "ledger.csv", [OFFLINE_HEADER, '1,"open', '2,a"b\\', "3,4"]
    )
    rows = to_tuples(read_offline_csv(spark, path))
    assert [row[0] for row in rows] == ["1", "2", "3"]
    assert rows[-1] == padded("3", "4")


@pytest.mark.parametrize("by_header", [False, True])
@pytest.mark.parametrize("undated_rows", [1, 50])
def test_reads_files_with_and_without_date_column_together(
    spark, tmp_path, by_header, undated_rows
):
    write_file(
        tmp_path / "a.csv",
        [OFFLINE_HEADER.removesuffix(",Date"), *["1,2,3,4,5,6"] * undated_rows],
    )
    write_file(tmp_path / "b.csv", [OFFLINE_HEADER, "1,2,3,4,5,6,7"])
    df = read_offline_csv(spark, str(tmp_path), by_header=by_header)
    assert_same_rows(df, [tuple("1234567"), *[padded(*"123456")] * undated_rows])


def test_resolves_columns_by_header_name(spark, tmp_path):
    header = (
        "Date,Till,Date_received,Distance,Discount_rate,Coupon_id,Merchant_id,user_id"
    )
    path = write_file(tmp_path / "ledger.csv", [header, "7,x,6,5,4,3,2,1"])
    assert to_tuples(read_offline_csv(spark, path, by_header=True)) == [
        tuple("1234567")
    ]


def test_rejects_header_missing_required_column(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks Distance"):
        read_offline_csv(
            spark, write_file(tmp_path / "online.csv", [ONLINE_HEADER]), by_header=True
        )


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize(
    "other_header",
    [
        OFFLINE_HEADER.removesuffix(",Date"),
        OFFLINE_HEADER.replace("User_id,Merchant_id", "Merchant_id,User_id"),
    ],
    ids=["no date", "other order"],
)
def test_validates_header_of_every_ledger_file(
    spark, tmp_path, other_header, multiline
):
    write_file(tmp_path / "a.csv", [OFFLINE_HEADER, *["1,2,3,4,5,6,7"] * 50])
    write_file(tmp_path / "b.csv", [other_header])
    with pytest.raises(Exception, match="header of .*b.csv does not have the columns"):
        ledger = read_offline_csv(
            spark, str(tmp_path), by_header=True, needs_date=True, multiline=multiline
        )
        ledger.filter("coupon_id = '3' AND date_used IS NOT NULL").count()


def test_rejects_directory_with_both_online_tables(spark, tmp_path):
    for name in ("online_ledger", "online_lines"):
        (tmp_path / f"{name}.parquet").mkdir()
    with pytest.raises(ValueError, match="holds both"):
        tables.online_ledger(spark, str(tmp_path))


def test_file_overwrite_is_atomic(spark, tmp_path):
    files.write_text_atomic(spark, str(tmp_path / "report 100%.txt"), "first")
    with open(tmp_path / "report 100%.txt") as reader:
        files.write_text_atomic(spark, str(tmp_path / "report 100%.txt"), "second")
        assert reader.read() == "first"
    assert files.read_text(spark, str(tmp_path / "report 100%.txt")) == "second"


EDGE_CASE_TEXT = st.none() | st.text("a0 ,\"\\\n\r\t#'券😀\x00\ufeff", max_size=5)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(*[EDGE_CASE_TEXT] * 7), min_size=40, max_size=80))
def test_export_round_trips_arbitrary_text(spark, tmp_path_factory, rows):
    assert_same_rows(
        export_offline(
            make_ledger_df(spark, rows), str(tmp_path_factory.mktemp("export"))
        ).rows,
        rows,
    )


def test_export_writes_gzip_with_header_and_overwrites_previous_output(spark, tmp_path):
    export_offline(make_ledger_df(spark, [tuple("abcdefg")] * 20), str(tmp_path))
    result = export_offline(
        make_ledger_df(spark, [padded(" 1 ", "", "null"), padded()]), str(tmp_path)
    )
    parts = read_part_files(tmp_path / "offline_csv")
    assert {path.suffix for path in (tmp_path / "offline_csv").glob("part-*")} == {
        ".gz"
    }
    assert {part[0] for part in parts} == {OFFLINE_HEADER}
    assert [line for part in parts for line in part[1:]] == [
        ' 1 ,"",null,null,null,null,null',
        ",".join(["null"] * 7),
    ]
    assert_same_rows(result.rows, [padded(" 1 ", ""), padded()])


def test_unlabelled_rows_are_written_without_a_date_column(spark, tmp_path):
    result = write_offline_csv(
        make_ledger_df(spark, [tuple("1234567")]).drop("date_used"),
        str(tmp_path / "csv"),
    )
    assert read_part_files(result.path) == [
        [OFFLINE_HEADER.removesuffix(",Date"), "1,2,3,4,5,6"]
    ]


def test_rejects_path_traversal_in_partition_value(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot name a partition"):
        write_partition(spark.range(1), str(tmp_path / "table"), "month", "x/../..")


def test_publish_never_overwrites_existing_file(spark, tmp_path):
    files.publish_text(spark, str(tmp_path), "one.json", "第一")
    with pytest.raises(FileExistsError):
        files.publish_text(spark, str(tmp_path), "one.json", "second")
    assert files.list_names(spark, str(tmp_path)) == ["one.json"]
    assert files.read_text(spark, str(tmp_path / "one.json")) == "第一"

"""Test reading the three CSV feeds from disk. All data is synthetic, including the deliberately malformed lines."""

import gzip

from tests.support import ts, make_df, rows
from tillhouse import schemas
from tillhouse.sources import replay
from tillhouse.sources.csv_feeds import (
    CUSTOMER_FEED,
    PRODUCT_FEED,
    TRANSACTION_FEED,
    read_feed,
)


def parse_lines(spark, feed_dir, feed, *lines, ending="\n"):
    """Write and parse a CSV file of `lines`. Return the staged rows and a mapping of rejected lines to reasons."""
    (feed_dir / "feed.csv").write_bytes(ending.join(["any header", *lines]).encode())
    parsed_df = read_feed(spark.read, str(feed_dir), feed)
    rejected = rows(parsed_df.filter("reason IS NOT NULL"), "line_text", "reason")
    return rows(parsed_df.filter("reason IS NULL"), *feed.schema.names), dict(rejected)


def test_customer_fields_are_neither_unquoted_nor_trimmed(spark, tmp_path):
    lines = [' 1 ,"Ada" , male', "\\N,,\\N", "2,a\\b\rc, \\N"]
    lines += ['3,"Lee, Sam",F', "4,Bo", " ,Cy,M", "#5,Di,F", "\uffff6,Ed,M"]
    staged, rejected = parse_lines(spark, tmp_path, CUSTOMER_FEED, *lines)
    assert staged == [
        (None, None, None),
        (1, '"Ada" ', " male"),
        (2, "a\\b\rc", " \\N"),
    ]
    assert rejected == dict.fromkeys(lines[3:5], "malformed") | dict.fromkeys(
        lines[5:], "customer_id"
    )


def test_product_fields_are_unquoted_and_then_trimmed(spark, tmp_path):
    lines = [
        '"1"," 27"" TV, black ","$1,299.00", 2 ,"",\\N," \\N "',
        '2,5" nail, "x" ,,\tAcme,,""""',
    ]
    assert parse_lines(spark, tmp_path, PRODUCT_FEED, *lines) == (
        [
            (1, '27" TV, black', "$1,299.00", 2, None, None, None),
            (2, '5" nail', '"x"', None, "\tAcme", None, '"'),
        ],
        {},
    )


def test_malformed_quoting_is_rejected_without_consuming_next_line(spark, tmp_path):
    malformed_lines = [
        '1,"open,1,2,a,3,b',
        '1,"shut"too,1,2,a,3,b',
        '1,"padded" ,1,2,a,3,b',
        '1,a,1,2,a,3,"',
    ]
    staged, rejected = parse_lines(
        spark, tmp_path, PRODUCT_FEED, *malformed_lines, "9,Mug,1,2,a,3,b"
    )
    assert rejected == dict.fromkeys(malformed_lines, "malformed")
    assert [row[0] for row in staged] == [9]


def test_transaction_rejection_reason_is_first_invalid_field(spark, tmp_path):
    reasons = {
        "order_id,order_date,product_id,quantity,customer_id,note": "order_id",
        "1,2019-02-30 00:00:00,x,1,1,": "order_date",
        "1,,9223372036854775808,1,1,": "product_id",
        "1,,1,2147483648,1.5,": "quantity",
        "1,,1,1,1.5,": "customer_id",
        "1,,1,1,1": "malformed",
    }
    long_note = '"' + 'a, ""b"" ' * 20_000 + '"'
    staged, rejected = parse_lines(
        spark,
        tmp_path,
        TRANSACTION_FEED,
        *reasons,
        f"0, 2019-4-7 8:5:0 ,+1,-2,\\N,{long_note}",
    )
    assert (staged, rejected) == ([(0, ts("2019-04-07 08:05"), 1, -2, None)], reasons)


def test_handles_crlf_and_skips_blank_lines(spark, tmp_path):
    lines = ["1,Ada,male", "", "   ", "1,Ada,male", "bad", ""]
    staged, rejected = parse_lines(
        spark, tmp_path, CUSTOMER_FEED, *lines, ending="\r\n"
    )
    assert (staged, rejected) == ([(1, "Ada", "male")] * 2, {"bad": "malformed"})


def test_skips_header_and_records_file_name_for_each_file(spark, tmp_path):
    (tmp_path / "may").mkdir()
    (tmp_path / "may" / "till 1+2%.csv").write_text("1,looks like,data\n2,Ada,F\n")
    (tmp_path / "june.csv.gz").write_bytes(gzip.compress(b"header\n3,Bo,M\n"))
    (tmp_path / "july.csv").write_text("only a header\n")
    parsed_df = read_feed(spark.read, str(tmp_path), CUSTOMER_FEED)
    assert rows(parsed_df, "customer_id", "file_name") == [
        (2, "till 1+2%.csv"),
        (3, "june.csv.gz"),
    ]


def test_file_split_across_partitions_preserves_all_rows(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    staged, _ = parse_lines(
        session,
        tmp_path,
        CUSTOMER_FEED,
        *(f"{customer_id},Ada,F" for customer_id in range(1_000)),
    )
    assert [row[0] for row in staged] == list(range(1_000))


def test_large_archived_file_is_restored_in_parts_and_read_as_one_file(
    spark, monkeypatch
):
    monkeypatch.setattr(replay, "LINES_PER_PART", 10)
    archive_df = make_df(
        spark,
        schemas.FEED_LINES,
        [("all.csv", line_no, f"{line_no},Ada,F") for line_no in range(1, 36)],
    )
    parsed_df = read_feed(
        spark.read, replay.restore_files(archive_df, CUSTOMER_FEED), CUSTOMER_FEED
    )
    assert sum("all.csv" in path for path in parsed_df.inputFiles()) == 4
    assert rows(parsed_df, "file_name", "customer_id") == [
        ("all.csv", customer_id) for customer_id in range(2, 36)
    ]

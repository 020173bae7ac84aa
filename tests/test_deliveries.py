"""Tests for CSV ingestion. All data, including the deliberately malformed text, is synthetic."""

import csv
import os
import random
from datetime import datetime, timezone
from unittest.mock import Mock

import pytest

from feedbackmart.plans.intake import find_delivery, read_plain_delivery
from feedbackmart.schema import FEED, RAW_CUSTOMER
from feedbackmart.sources.deliveries import (
    Conventions,
    read_by_header,
    build_string_schema,
    with_typed_dates,
    cast_columns,
)
from feedbackmart.sources.formats import CSV
from feedbackmart.sources.scratch import ScratchSpace
from tests.support import executed_plan, frame, line, setting, values


@pytest.fixture
def read(spark):
    with ScratchSpace(spark) as scratch:

        def read_files(path, table, **options):
            return read_by_header(spark, str(path), table, scratch.keep, **options)

        yield read_files


@pytest.fixture(scope="module")
def feed(spark):
    rng = random.Random(0)
    tokens = [
        "a",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "é",
        "😀",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(3000)]
    texts += ["n/a", "null", "NaN", "007", "x" * 200_000, "many\n\nlines," * 20_000]
    records = [
        line(n, review_text=text, gender=text[:3]) for n, text in enumerate(texts)
    ]
    return frame(spark, FEED, records)


def write_source_files(df, folder, line_end):
    folder.mkdir()
    with open(folder / "export.csv", "w", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, lineterminator=line_end).writerows([df.columns, *df.collect()])
    return str(folder)


@pytest.mark.parametrize("split_bytes", ["30k", "128m"])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_rows_and_order_are_independent_of_line_ending_and_split_size(
    spark, read, feed, tmp_path, line_end, split_bytes
):
    folder = write_source_files(feed, tmp_path / "files", line_end)
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        df = read(folder, FEED)
    assert values(df, *FEED.columns) == values(feed)
    assert values(df, "row_no", "line_no") == list(
        enumerate(values(feed, "line_no"), start=1)
    )


def test_csv_round_trip_preserves_arbitrary_text(read, feed, tmp_path):
    CSV.write(feed, str(tmp_path / "files"))
    assert values(read(tmp_path / "files", FEED), *FEED.columns) == values(feed)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_file_without_multiline_fields_is_splittable(spark, read, tmp_path, line_end):
    rows = [
        "customer_id,email",
        *(f'{n},"a, b"' if n % 2 else f"{n}," for n in range(1, 2001)),
        "",
    ]
    (tmp_path / "a.csv").write_bytes(line_end.join(rows).encode())
    options = Conventions(line_breaks_in_texts=False)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "2k"):
        rows = read(tmp_path, RAW_CUSTOMER, conventions=options)
    assert len(rows.inputFiles()) > 5
    expected = [(n, n, "a, b" if n % 2 else None, []) for n in range(1, 2001)]
    assert values(rows, "row_no", "customer_id", "email", "unreadable") == expected


@pytest.mark.parametrize("strays", [1, 2])
def test_quote_in_unquoted_field_is_literal_and_does_not_merge_rows(
    read, tmp_path, strays
):
    (tmp_path / "a.csv").write_bytes(
        b"customer_id,email\r\n" + b'1,12" set\r\n2,x\r\n' * strays
    )
    rows = values(read(tmp_path, RAW_CUSTOMER), "customer_id", "email")
    assert rows == [(1, '12" set')] * strays + [(2, "x")] * strays


def test_raises_if_any_file_is_missing_a_required_column(read, tmp_path):
    (tmp_path / "a.csv").write_text("customer_id\n1\n")
    (tmp_path / "b.csv").write_text("customer_id,email\n2,x\n")
    with pytest.raises(ValueError, match="a.csv lacks"):
        read(tmp_path, RAW_CUSTOMER, required=["email"])


def test_unparseable_date_is_flagged_without_dropping_the_row(spark, read, tmp_path):
    records = [line(1), line(2, order_date="30.02.2025"), line(3, feedback_date="")]
    CSV.write(frame(spark, FEED, records), str(tmp_path / "files"))
    typed_df = with_typed_dates(read(tmp_path / "files", FEED))
    assert values(typed_df, "line_no", "has_bad_date") == [
        (1, False),
        (2, True),
        (3, False),
    ]


def test_reads_numbered_file_with_reordered_columns(spark, read, tmp_path):
    feed_df = frame(spark, FEED, [line(7)])
    CSV.write(
        feed_df.select("file_id", "line_no", *FEED.columns[2:]), str(tmp_path / "files")
    )
    assert values(read(tmp_path / "files", FEED), *FEED.columns) == values(feed_df)


def test_columns_are_matched_by_header_in_each_file(read, tmp_path):
    (tmp_path / "a [1].csv").write_bytes(
        b'\xef\xbb\xbfCustomerID,Week,Location\r\n1,9,"A, B"\r\n'
    )
    (tmp_path / "b 100%.csv").write_text(
        'age,"customer id",first_name\n40,2,"x\nage,y"\n'
    )
    (tmp_path / "empty.csv").write_text("")
    df = read(tmp_path, RAW_CUSTOMER)
    assert values(
        df, "customer_id", "customer_location", "age", "first_name", "email"
    ) == [
        (1, "A, B", None, None, None),
        (2, None, 40, "x\nage,y", None),
    ]


@pytest.mark.parametrize(
    "content, ids",
    [
        (b'\xef\xbb\xbf"CustomerID",,"Age"\r\n1,,30\r\n', [1] * 3),
        (b"\ncustomer_id,\r\n2,\r\n", [2] * 3),
        (b"\n\n", []),
    ],
)
def test_files_with_same_layout_are_parsed_in_one_pass(spark, tmp_path, content, ids):
    for name in "abc":
        (tmp_path / f"{name}.csv").write_bytes(content)
    with ScratchSpace(spark) as scratch:
        keep_spy = Mock(side_effect=scratch.keep)
        df = read_by_header(spark, str(tmp_path), RAW_CUSTOMER, keep_spy)
        assert (values(df, "customer_id"), keep_spy.call_count) == (ids, 1)


def write_files(folder, *contents):
    """Write CSV files, padded with blank lines to set read order: Spark reads the largest first."""
    for index, content in enumerate(contents):
        (folder / f"{index}.csv").write_bytes(content.ljust(300 - index, b"\n"))


@pytest.mark.parametrize("line_breaks", [True, False])
@pytest.mark.parametrize("ends", [(b"\n", b"\r\n"), (b"\r\n", b"\n")])
def test_lf_and_crlf_files_are_parsed_in_one_pass(spark, tmp_path, ends, line_breaks):
    lines = [b"customer_id,age", b"1,30", b"1,NA", b"", b",", b"4,x", b"5", b""]
    write_files(tmp_path, *(line_end.join(lines) for line_end in ends * 2), lines[0])
    options = Conventions(null_values=["NA"], line_breaks_in_texts=line_breaks)
    with ScratchSpace(spark) as scratch:
        keep_spy = Mock(side_effect=scratch.keep)
        df = read_by_header(
            spark, str(tmp_path), RAW_CUSTOMER, keep_spy, conventions=options
        )
        actual = values(df, "row_no", "customer_id", "age", "unreadable.text")
    expected = [(1, 1, 30, []), (2, 1, None, []), (3, None, None, [])]
    expected += [(4, 4, None, ["x"]), (5, 5, None, ["5"])]
    assert actual == [row for row in expected for _ in range(4)]
    assert keep_spy.call_count == 1


@pytest.mark.parametrize("ends", [(b"\n", b"\r\n"), (b"\r\n", b"\n")])
def test_quoted_trailing_cr_is_preserved_in_lf_files_read_with_crlf_files(
    read, tmp_path, ends
):
    lines = [b"customer_id,email", b"1,b", b"2,", b""]
    contents = {b"\n": b'customer_id,email\n3,"a\r"\n', b"\r\n": b"\r\n".join(lines)}
    write_files(tmp_path, *(contents[line_end] for line_end in ends * 2))
    assert values(read(tmp_path, RAW_CUSTOMER), "email") == [
        None,
        None,
        "a\r",
        "a\r",
        "b",
        "b",
    ]


def test_extra_header_column_is_not_mistaken_for_a_different_line_ending(
    read, tmp_path
):
    write_files(
        tmp_path, b"customer_id,age\r\n1,30\r\n", b"customer_id,age,email\r\n2,40,x\r\n"
    )
    df = read(tmp_path, RAW_CUSTOMER)
    assert values(df, "customer_id", "email", "unreadable") == [
        (1, None, []),
        (2, "x", []),
    ]


def test_plain_files_are_ingested_once_and_numbered_in_arrival_order(
    spark, store, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def write_input_file(name, day, *ids):
        (inbox / name).write_text("FeedbackID\n" + "".join(f"{key}\n" for key in ids))
        arrival_time = datetime(2025, 1, day, tzinfo=timezone.utc).timestamp()
        os.utime(inbox / name, (arrival_time, arrival_time))

    def ingest(txn):
        with ScratchSpace(spark) as scratch:
            delivery = find_delivery(str(inbox), txn)
            delivery.register(txn)
            df = read_plain_delivery(delivery, scratch.keep)
            assert df.drop("unreadable").dtypes == frame(spark, FEED, []).dtypes
            assert not any(values(df, "unreadable"))
            return [
                r[1:]
                for r in values(df, "line_no", "file_id", "feedback_id", "received_at")
            ]

    write_input_file("z.csv", 1, 30, 10)
    write_input_file("b [2].csv", 2, 20)
    first_day = datetime(2025, 1, 1)
    second_day = datetime(2025, 1, 2)
    expected = [(1, 30, first_day), (1, 10, first_day), (2, 20, second_day)]
    failed_txn = store.begin("test")
    retry_txn = store.begin("test")
    assert ingest(failed_txn) == ingest(retry_txn) == expected
    retry_txn.commit()
    assert find_delivery(str(inbox), store.begin("test")) is None

    write_input_file("a.csv", 1, 40)
    write_input_file("z.csv", 2, 50)
    assert ingest(store.begin("test")) == [(3, 40, first_day), (4, 50, second_day)]


def test_split_column_is_pruned_unless_row_number_is_selected(spark, read, tmp_path):
    (tmp_path / "a.csv").write_text("customer_id,age\n1,30\n2,40\n")
    (tmp_path / "b.csv").write_text("customer_id,age\n3,50\n")
    df = read(tmp_path, RAW_CUSTOMER)
    assert values(df, "customer_id", "row_no") == [(1, 1), (2, 2), (3, 1)]
    assert values(df, "age") == [30, 40, 50]
    assert "split#" in executed_plan(df.select("row_no"))
    assert "split#" not in executed_plan(df.select("age"))


def test_number_is_parsed_once_for_both_value_and_parse_error(spark):
    records = [
        {"customer_id": "1", "age": "30.0"},
        {"customer_id": "2", "age": "forty"},
    ]
    raw_df = frame(
        spark, build_string_schema(RAW_CUSTOMER.columns), records
    ).repartition(2)
    typed_df = cast_columns(raw_df, RAW_CUSTOMER)
    assert values(typed_df, "customer_id", "age", "unreadable") == [
        (1, 30, []),
        (2, None, [("age", "forty")]),
    ]
    assert executed_plan(typed_df).count("regexp_extract(age") == 1

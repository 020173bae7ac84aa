from datetime import date
from decimal import Decimal

import pytest

from feedbackmart.plans.raw_load import (
    QUARANTINE,
    RECOVERED_LINES,
    REFUSED_FILES,
    line_outcomes,
    load_by_header,
    load_files,
    load_lines,
    load_whole_files,
    replay_quarantine,
    with_lineage,
)
from feedbackmart.schema import (
    FEED,
    RAW_CATEGORY,
    RAW_CUSTOMER,
    RAW_FEEDBACK,
    RAW_TABLES,
)
from feedbackmart.sources.deliveries import WHOLE_LINE_MARKER, Conventions
from feedbackmart.sources.scratch import materialize
from feedbackmart.sources.store import Transaction
from tests.support import (
    frame,
    line,
    logged_events,
    rows_read,
    setting,
    file_backed_frame,
    values,
)


@pytest.fixture
def feed(spark):
    lines = [
        line(1, rating=9, first_name="Invalid", file_id=2),
        line(2, first_name="", feedback_id=10),
        line(2, first_name="", feedback_id=10),
        line(3, first_name="Corrected", feedback_id=10, customer_id=2, rating=1),
        line(4, feedback_id=None, category_id=5, file_id=2),
    ]
    return frame(spark, FEED, lines)


def test_keeps_first_valid_line_per_key_in_each_table(feed, store):
    raw = load_lines(feed, store).after
    assert values(raw[RAW_CUSTOMER], "customer_id", "first_name") == [
        (1, None),
        (2, "Corrected"),
    ]
    assert values(raw[RAW_FEEDBACK], "feedback_id", "rating", "feedback_date") == [
        (10, 5, date(2025, 1, 9))
    ]
    assert values(raw[RAW_CATEGORY], "category_id") == [1, 5]


def test_load_counts_reconcile_with_input_rows(feed, store):
    result = load_lines(feed, store)
    (quarantined,) = result.after[QUARANTINE].collect()
    assert (quarantined.first_name, quarantined.violations) == (
        "Invalid",
        [("rating", "range")],
    )
    counts = store.history()[-1]["counts"]
    outcomes = [
        counts[f"raw_feedback.{name}"] for name in ("null_keys", "duplicates", "added")
    ]
    assert (counts["delivered_rows"], counts["invalid_rows"], outcomes) == (
        5,
        1,
        [1, 2, 1],
    )


def test_existing_rows_are_not_updated(spark, feed, store):
    load_lines(feed, store)
    earlier_line = frame(spark, FEED, [line(0, feedback_id=10, rating=2)])
    assert values(load_lines(earlier_line, store).after[RAW_FEEDBACK], "rating") == [5]


@pytest.mark.parametrize("load", [load_lines, load_whole_files])
def test_load_is_idempotent(feed, store, load):
    first = load(feed, store)
    assert load(feed.repartition(3), store).after.folders == first.after.folders


def test_load_is_atomic_across_tables(feed, store, monkeypatch):
    original_append = Transaction.append

    def fail_on_feedback(txn, table, rows):
        if table.name == RAW_FEEDBACK.name:
            raise OSError("disk full")
        return original_append(txn, table, rows)

    monkeypatch.setattr(Transaction, "append", fail_on_feedback)
    with pytest.raises(OSError):
        load_lines(feed, store)
    assert store.snapshot().folders == {}


def test_null_line_number_fails_load(spark, store):
    with pytest.raises(Exception, match="no line_no"):
        load_lines(frame(spark, FEED, [line(1), line(None, feedback_id=2)]), store)
    assert store.snapshot().folders == {}


def test_unrecognised_header_fails_load(store, tmp_path):
    (tmp_path / "a.csv").write_text("FeedbackID;Rating\n1;5\n")
    with pytest.raises(ValueError, match="lacks"):
        load_files(str(tmp_path / "a.csv"), store, plain=True)
    assert store.snapshot().folders == {}


def test_missing_tables_are_created_with_their_schemas(spark, store):
    raw = load_lines(frame(spark, FEED, []), store).after
    for table in RAW_TABLES:
        written_df = spark.read.parquet(*raw.paths(table.name))
        assert written_df.select(table.columns).schema == table.schema


def test_file_with_invalid_line_is_rejected_until_corrected(spark, feed, store):
    raw = load_whole_files(feed, store).after
    assert values(raw[RAW_CATEGORY], "category_id") == [1]
    assert values(raw[REFUSED_FILES]) == [(2, 1, "rating breaks the range rule")]
    corrected = frame(spark, FEED, [line(9, category_id=5, file_id=2)])
    assert values(
        load_whole_files(corrected, store).after[RAW_CATEGORY], "category_id"
    ) == [1, 5]


@pytest.fixture
def plain_files(tmp_path):
    # Synthetic input files; the second has deliberately unparseable numbers.
    (tmp_path / "a.csv").write_text(
        "FeedbackID,Rating,TotalAmount\n1,4.0,100.0\n2,,20.10\n"
    )
    (tmp_path / "b.csv").write_text("FeedbackID,Rating,TotalAmount\n3,4.5,n/a\n4,5,1\n")
    return f"{tmp_path}/*.csv"


def test_unparseable_number_in_plain_file_is_quarantined_with_raw_text(
    plain_files, store
):
    raw = load_files(plain_files, store, plain=True).after
    assert values(raw[RAW_FEEDBACK], "feedback_id", "rating", "total_amount") == [
        (1, 4, 100),
        (2, None, Decimal("20.10")),
        (4, 5, 1),
    ]
    assert values(raw[QUARANTINE], "unreadable") == [
        [("total_amount", "n/a"), ("rating", "4.5")]
    ]


def test_strict_load_rejects_file_with_unparseable_number(plain_files, store):
    raw = load_files(plain_files, store, plain=True, strict=True).after
    assert values(raw[RAW_FEEDBACK], "feedback_id") == [1, 2]
    assert values(raw[REFUSED_FILES], "file_id", "reason") == [
        (2, "total_amount is no number")
    ]


def test_column_missing_from_first_file_stays_null(store, tmp_path):
    (tmp_path / "old.csv").write_text("line_no,customer_id,age\n1,7,30\n")
    (tmp_path / "new.csv").write_text("gender,age,customer_id,line_no\nfemale,31,7,2\n")
    raw = load_by_header(f"{tmp_path}/*.csv", store, RAW_CUSTOMER).after
    assert values(raw[RAW_CUSTOMER], "customer_id", "age", "gender") == [(7, 30, None)]


# Synthetic input file with deliberately malformed lines.
MALFORMED_ROWS = [
    "rating,feedback_id,line_no,total_amount,review_text",
    '5,1,1,1.50,the 12" pan is fine',
    '4,2,2,2,"a\r\nb"',
    "",
    "rating,feedback_id,line_no,total_amount,review_text",
    "5,3,3,1.000.000,x",
    "5,4,4,1.5.0,x",
    "5,5,5",
    "n/a,6,6,1,x",
    "5,7,7,1,x,surplus",
    "3.0,8,8,,n/a",
]


@pytest.mark.parametrize(
    "plain, line_end, split_bytes",
    [
        (False, "\n", "128m"),
        (False, "\r\n", "64"),
        (True, "\n", "64"),
        (True, "\r\n", "128m"),
    ],
)
def test_quarantines_malformed_lines_with_raw_text_and_loads_valid_lines(
    spark, store, tmp_path, plain, line_end, split_bytes
):
    (tmp_path / "a.csv").write_bytes(line_end.join(MALFORMED_ROWS).encode())
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        with setting(spark, "spark.sql.files.maxPartitionNum", "4"):
            result = load_files(str(tmp_path / "a.csv"), store, plain=plain)
    columns = ["feedback_id", "rating", "total_amount", "review_text"]
    assert values(result.after[RAW_FEEDBACK], *columns) == [
        (1, 5, Decimal("1.50"), 'the 12" pan is fine'),
        (2, 4, 2, "a\r\nb"),
        (8, 3, None, "n/a"),
    ]
    (_, repeated_header), *others = values(
        result.after[QUARANTINE], "feedback_id", "unreadable"
    )
    assert ("rating", "rating") in repeated_header and others == [
        (3, [("total_amount", "1.000.000")]),
        (4, [("total_amount", "1.5.0")]),
        (5, [(WHOLE_LINE_MARKER, "5,5,5")]),
        (6, [("rating", "n/a")]),
        (7, [(WHOLE_LINE_MARKER, "5,7,7,1,x,surplus")]),
    ]
    assert (result.counts["delivered_rows"], result.counts["invalid_rows"]) == (9, 6)


def test_malformed_line_without_line_number_rejects_only_its_file(store, tmp_path):
    (tmp_path / "a.csv").write_text("line_no,file_id,feedback_id\n1,2,1\ngarbage\n")
    (tmp_path / "b.csv").write_text("line_no,file_id,feedback_id\n5,1,5\n")
    raw = load_files(f"{tmp_path}/*.csv", store, strict=True).after
    assert values(raw[RAW_FEEDBACK], "feedback_id") == [5]
    assert values(raw[REFUSED_FILES]) == [
        (2, None, "the line has too few or too many fields")
    ]


@pytest.mark.parametrize(
    "conventions, expected",
    [
        (Conventions(), []),
        (
            Conventions(null_values=["NA"], date_formats=["yyyy-MM-dd HH:mm:ss"]),
            [(1, date(2025, 1, 9), "NA"), (2, None, "n/a")],
        ),
    ],
)
def test_null_markers_and_date_formats_are_opt_in(
    store, tmp_path, conventions, expected
):
    (tmp_path / "a.csv").write_text(
        "FeedbackID,Age,FeedbackDate,ReviewText\n1,30,2025-01-09 00:00:00,NA\n2,NA,,n/a\n"
    )
    raw = load_files(
        str(tmp_path / "a.csv"), store, plain=True, conventions=conventions
    ).after
    assert (
        values(raw[RAW_FEEDBACK], "feedback_id", "feedback_date", "review_text")
        == expected
    )
    assert raw[QUARANTINE].count() == 2 - len(expected)


def test_quarantine_replay_loads_newly_valid_lines_and_leaves_others_unchanged(
    spark, store
):
    lines = [
        line(1, feedback_id=9, feedback_date=" 9.1.2025 ", rating=1),
        line(2, order_date="2.1.2025"),
        line(3, order_date="2.1.2025", rating=6),
        line(4, feedback_date="30.2.2025"),
        line(9),
    ]
    load_lines(frame(spark, FEED, lines), store)
    raw = replay_quarantine(store, ["d.M.yyyy"]).after
    expected_loaded = [(2, 5, date(2025, 1, 2)), (9, 5, date(2025, 1, 2))]
    remaining = [
        (3, "2.1.2025", [("rating", "range")]),
        (4, "2025-01-02", [("feedback_date", "date")]),
    ]
    load_lines(frame(spark, FEED, lines), store)
    for snapshot in raw, replay_quarantine(store, ["d.M.yyyy"]).after:
        assert (
            values(snapshot[RAW_FEEDBACK], "feedback_id", "rating", "order_date")
            == expected_loaded
        )
        assert (
            values(snapshot[QUARANTINE], "line_no", "order_date", "violations")
            == remaining
        )
        assert values(snapshot[RECOVERED_LINES], "line_no") == [1, 2]


def test_input_is_scanned_once_for_metrics_and_once_per_table(
    spark, store, tmp_path, no_broadcast
):
    lines = [
        *map(line, range(97)),
        line(1),
        line(98, feedback_id=None),
        line(99, rating=9),
    ]
    feed = file_backed_frame(spark, tmp_path, FEED, lines)
    with logged_events(spark) as events:
        counts = load_lines(feed, store).counts
    outcomes = [
        counts[f"raw_feedback.{name}"] for name in ("null_keys", "duplicates", "added")
    ]
    assert (counts["delivered_rows"], counts["invalid_rows"], outcomes) == (
        100,
        1,
        [1, 1, 97],
    )
    assert rows_read(events) <= (1 + len([*RAW_TABLES, QUARANTINE])) * len(lines)


def test_unnumbered_lines_are_quarantined_once_despite_redelivery(
    store, tmp_path, no_broadcast
):
    # Synthetic input file with deliberately invalid lines, delivered twice.
    rows = [
        "line_no,rating,file_id,received_at",
        *[",5,1,2025-01-09", "7,9,1,2025-01-09"] * 2,
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text("\n".join(rows))
        raw = load_files(f"{tmp_path}/*.csv", store).after
        assert values(raw[QUARANTINE], "line_no") == [None, None, 7]


def test_materialized_lines_can_be_audited_after_load_without_copying(store, tmp_path):
    # Synthetic input file with deliberately invalid lines.
    (tmp_path / "a.csv").write_text(
        "line_no,feedback_id,rating\n1,7,5\n2,7,4\n3,,5\n4,8,9\n5,9,x"
    )
    input_dfs = []
    result = load_files(
        str(tmp_path / "a.csv"),
        store,
        on_read=input_dfs.append,
        keep=lambda df: materialize(df, str(tmp_path / "lines")),
    )
    assert values(
        line_outcomes(input_dfs[0], result), "line_no", "outcome", "adds_feedback"
    ) == [
        (1, "accepted", True),
        (2, "accepted", False),
        (3, "accepted", False),
        (4, "invalid", False),
        (5, "unreadable", False),
    ]


def test_missing_file_id_falls_back_to_min_id_in_file_then_file_number(store, tmp_path):
    (tmp_path / "a.csv").write_text("line_no,file_id,feedback_id\n1,8,1\n2,,2\n3,7,3\n")
    (tmp_path / "b.csv").write_text("line_no,file_id,feedback_id\n4,,4\n")
    added_df = load_files(f"{tmp_path}/*.csv", store).added[with_lineage(RAW_FEEDBACK)]
    assert values(added_df, "feedback_id", "file_id") == [
        (1, 8),
        (2, 7),
        (3, 7),
        (4, 2),
    ]

"""Check that each stream's final state matches a batch SQL query over the same input.

Rows arrive out of order across several files, the stream is stopped and restarted, and one
micro-batch is replayed to simulate a crash between the sink commit and the checkpoint commit.
"""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from feedbackmart.operators.star import flatten
from feedbackmart.plans.raw_load import QUARANTINE, load_lines
from feedbackmart.plans.revision import revise_warehouse
from feedbackmart.quality.integrity import count_orphans
from feedbackmart.queries import streams as queries
from feedbackmart.queries.feed import FEED_RULE_VIOLATIONS_SQL
from feedbackmart.queries.model import train_warehouse_model
from feedbackmart.queries.raw import RAW_FEEDBACK_MERGE_SQL, get_inserted_row_lineage
from feedbackmart.schema import (
    DATE_DIM,
    DIMENSIONS,
    FEED,
    FEEDBACK_FACT,
    ID_COLUMNS,
    RAW_CUSTOMER,
    RAW_FEEDBACK,
    RAW_TABLES,
    STAR_TABLES,
    ForeignKey,
)
from feedbackmart.sources.deliveries import Conventions
from feedbackmart.sources.store import Store, TableFolder
from feedbackmart.streaming import counts, loads, ranking, scoring
from feedbackmart.streaming.runner import Run, read_delivery_stream, read_stream
from tests.support import (
    assert_matches_sql,
    frame,
    line,
    logged_events,
    read_rows,
    values,
    write_file,
)


@pytest.fixture
def data(spark, awkward_dir):
    return TableFolder(spark, awkward_dir)


@pytest.fixture
def run_with_mishaps(spark, awkward_dir, store, tmp_path):
    def run(table, start_query, with_duplicates=True):
        rows = read_rows(awkward_dir, table)
        random.Random(0).shuffle(rows)
        batches = [
            rows[0::3],
            rows[1::3],
            rows[2::3] + (rows[::2] if with_duplicates else []),
        ]
        config = Run(str(tmp_path / "checkpoint"))

        def write_and_process(*batch_ids):
            for batch_id in batch_ids:
                write_file(
                    tmp_path / "inbox" / f"{batch_id}.parquet", table, batches[batch_id]
                )
            stream_df = read_stream(
                spark, str(tmp_path / "inbox"), table, files_per_batch=1
            )
            start_query(stream_df, config).awaitTermination()

        initial_version = store.snapshot().version
        write_and_process(0, 1)
        for second_batch_commit_file in Path(config.checkpoint, "commits").glob("*1*"):
            second_batch_commit_file.unlink()
        write_and_process(2)
        assert store.snapshot().version - initial_version == len(batches) + 1
        return store.snapshot()

    return run


def test_raw_load(data, store, run_with_mishaps):
    store.adopt(data, RAW_TABLES)
    raw = run_with_mishaps(
        FEED, lambda feed, config: loads.start_raw_load(feed, store, config)
    )
    assert_matches_sql(
        get_inserted_row_lineage(raw), data.root, queries.STREAM_RAW_LOAD_SQL
    )
    merged_sql = f"SELECT * EXCLUDE (is_new) FROM ({RAW_FEEDBACK_MERGE_SQL})"
    assert_matches_sql(raw[RAW_FEEDBACK], data.root, merged_sql)
    invalid_sql = f"SELECT DISTINCT line_no FROM ({FEED_RULE_VIOLATIONS_SQL})"
    assert_matches_sql(raw[QUARANTINE].select("line_no"), data.root, invalid_sql)


def test_late_line_replaces_only_rows_from_same_stream(spark, store):
    def make_batch(*lines):
        return frame(spark, FEED, [line(n, customer_id=key, age=n) for n, key in lines])

    load_lines(make_batch((50, 1)), store)
    loads.load_raw_batch(make_batch((60, 2), (61, 3)), store, "ours")
    loads.load_raw_batch(make_batch((70, 4)), store, "another")
    raw = loads.load_raw_batch(
        make_batch((10, 1), (20, 2), (40, 4)), store, "ours"
    ).after
    assert values(raw[RAW_CUSTOMER], "customer_id", "age") == [
        (1, 50),
        (2, 20),
        (3, 61),
        (4, 70),
    ]


def test_warehouse_load(data, store, run_with_mishaps):
    initial_snapshot = store.adopt(data, STAR_TABLES).snapshot()
    star = run_with_mishaps(
        RAW_FEEDBACK,
        lambda df, config: loads.start_warehouse_load(df, lambda: data, store, config),
    )
    added = star.since(initial_snapshot)
    facts = flatten(
        added[FEEDBACK_FACT], star, [*ID_COLUMNS, "rating", "feedback_date"]
    )
    assert_matches_sql(facts, data.root, queries.STREAM_WAREHOUSE_LOAD_SQL)

    tables = {
        **{table: star[table] for table in DIMENSIONS},
        FEEDBACK_FACT: added[FEEDBACK_FACT],
    }
    orphans = count_orphans(
        tables, [ForeignKey(FEEDBACK_FACT, table) for table in DIMENSIONS]
    )
    assert set(values(orphans, "orphan_rows")) == {0}
    new_dates = values(added[DATE_DIM], "feedback_date")
    for keys in (new_dates, *(values(star[table], table.key) for table in DIMENSIONS)):
        assert keys and len(keys) == len(set(keys))


def collect_star_rows(star):
    """Collect the rows of every star schema table, replacing date IDs with dates."""
    facts = flatten(star[FEEDBACK_FACT], star, [*ID_COLUMNS, "rating", "feedback_date"])
    return [
        values(facts),
        *(values(star[table].drop("date_id")) for table in DIMENSIONS),
    ]


def make_feed_range(spark, start, end, keys=("feedback_id", "customer_id")):
    """Build valid feed lines whose ``keys`` columns equal their line numbers."""
    ids = dict.fromkeys(["line_no", *keys], col("id"))
    id_col = explode(sequence(lit(start).cast("long"), lit(end - 1).cast("long")))
    return (
        frame(spark, FEED, [line(0)])
        .withColumn("id", id_col)
        .withColumns(ids)
        .drop("id")
    )


def rows_read_and_shuffled(spark, job):
    with logged_events(spark) as events:
        job()
    tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
    num_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
    return num_read, sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


@pytest.mark.parametrize(
    "handle",
    [
        lambda feed, store: counts.count_lines(
            counts.build_line_ledger_entries(feed), store
        ),
        lambda feed, store: counts.count_feedback(
            counts.build_feedback_ledger_entries(feed), store
        ),
        lambda feed, store: loads.load_raw_batch(feed, store, "stream"),
    ],
    ids=["load monitor", "monthly sentiment", "raw load"],
)
def test_batch_cost_for_new_keys_does_not_grow_with_history(
    spark, store, no_broadcast, handle
):
    def measure_cost(history_size):
        batch = make_feed_range(spark, history_size, history_size + 1000)
        return rows_read_and_shuffled(spark, lambda: handle(batch, store))

    handle(make_feed_range(spark, 0, 10_000), store)
    baseline = measure_cost(10_000)
    handle(make_feed_range(spark, 11_000, 100_000), store)
    assert (
        measure_cost(100_000) == pytest.approx(baseline, rel=0.2)
        and min(baseline) >= 1000
    )


def test_revising_recent_star_rows_avoids_full_scan(
    spark, store, no_broadcast, tmp_path
):
    raw_store = Store(spark, f"{tmp_path}/raw")
    keys = [key for key in ID_COLUMNS if key != "category_id"]

    def load(feed):
        revise_warehouse(
            loads.load_raw_batch(feed, raw_store, "stream").after, store, "stream"
        )

    def measure_cost(start, end):
        load(make_feed_range(spark, start, end - 1000, keys))
        load(make_feed_range(spark, end - 1000, end, keys))
        corrections = {"line_no": -col("line_no"), "rating": lit(1)}
        late_df = make_feed_range(spark, end - 100, end, keys).withColumns(corrections)
        return rows_read_and_shuffled(spark, lambda: load(late_df))

    baseline = measure_cost(0, 10_000)
    scaled = measure_cost(10_000, 100_000)
    # A single scan of the added history would read 90,000 more rows.
    assert scaled == pytest.approx(baseline, abs=45_000)
    ratings = store.snapshot()[FEEDBACK_FACT].groupBy("rating").count()
    assert values(ratings) == [(1, 200), (5, 99_800)]


def test_file_stream_quarantines_malformed_lines(spark, store, tmp_path):
    def make_row(line_no, rating):
        return ",".join(
            str(line(line_no, rating=rating).get(name, "")) for name in FEED.columns
        )

    # Synthetic input file with CRLF line endings and deliberately malformed lines.
    rows = [
        ",".join(FEED.columns),
        make_row(1, 4),
        make_row(2, "NA"),
        make_row(3, "n/a"),
        "",
        "4,1",
        "",
    ]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "a.csv").write_bytes("\r\n".join(rows).encode())
    feed = read_delivery_stream(
        spark, f"{tmp_path}/inbox", Conventions(null_values=["NA"])
    )
    loads.start_raw_load(feed, store, Run.beside(store)).awaitTermination()
    assert values(store.snapshot()[RAW_FEEDBACK], "feedback_id", "rating") == [
        (1, 4),
        (2, None),
    ]
    assert values(store.snapshot()[QUARANTINE], "line_no") == [3, 4]


def test_load_monitor(data, store, run_with_mishaps):
    snapshot = run_with_mishaps(
        FEED, lambda df, config: counts.start_load_monitor(df, store, config)
    )
    assert_matches_sql(
        snapshot[counts.DAILY_LINES], data.root, queries.STREAM_LOAD_MONITOR_SQL
    )


def test_monthly_sentiment(data, store, run_with_mishaps):
    def start_query(feed, config):
        return counts.start_monthly_sentiment(feed, store, config)

    snapshot = run_with_mishaps(FEED, start_query)
    expected_sql = queries.STREAM_MONTHLY_SENTIMENT_SQL
    assert_matches_sql(snapshot[counts.MONTHLY_SENTIMENT], data.root, expected_sql)


def test_month_is_removed_when_its_only_feedback_is_superseded(spark, store):
    def process_line(line_no, feedback_date):
        feed = frame(
            spark, FEED, [line(line_no, feedback_id=1, feedback_date=feedback_date)]
        )
        snapshot = counts.count_feedback(
            counts.build_feedback_ledger_entries(feed), store
        ).after
        return values(snapshot[counts.MONTHLY_SENTIMENT], "cal_month", "positive_count")

    assert process_line(9, "2025-03-01") == [(3, 1)]
    assert process_line(5, "unknown") == []
    assert process_line(7, "2025-02-01") == []
    assert process_line(1, "2025-01-01") == [(1, 1)]


def test_restarted_stream_processes_late_file_regardless_of_age(spark, tmp_path):
    def write_and_count(line_no, modified_at):
        path = tmp_path / "tables" / f"{FEED.name}.parquet" / f"{line_no}.parquet"
        write_file(path, FEED, [line(line_no)])
        os.utime(path, (modified_at, modified_at))
        days = queries.stream_load_monitor(
            spark, f"{tmp_path}/tables", out_dir=f"{tmp_path}/out"
        )
        return values(days, "line_count")

    assert write_and_count(2, modified_at=1_700_000_000) == [1]
    assert write_and_count(1, modified_at=1_000_000_000) == [2]


def test_running_stream_commits_each_new_file(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    feed = read_stream(spark, str(tmp_path / "inbox"), FEED)
    query = counts.start_load_monitor(
        feed, store, Run.beside(store, every="100 milliseconds")
    )
    try:
        for line_no in (1, 2):
            write_file(tmp_path / "upload.parquet", FEED, [line(line_no)])
            (tmp_path / "upload.parquet").rename(
                tmp_path / "inbox" / f"{line_no}.parquet"
            )
            # Call twice: the first may return after a poll that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert values(store.snapshot()[counts.DAILY_LINES], "line_count") == [
                line_no
            ]
    finally:
        query.stop()


def test_ranking(data, store, run_with_mishaps):
    def start_query(df, config):
        return ranking.start_ranking(
            df, lambda: data, store, config, queries.DEFAULT_AS_OF
        )

    snapshot = run_with_mishaps(RAW_FEEDBACK, start_query, with_duplicates=False)
    assert_matches_sql(
        snapshot[ranking.RANKING], data.root, queries.STREAM_TOP_POSITIVE_CUSTOMERS_SQL
    )


def test_scoring(spark, data, store, run_with_mishaps):
    model = train_warehouse_model(data)
    snapshot = run_with_mishaps(
        FEED, lambda df, config: scoring.start_scoring(df, model, store, config)
    )
    batch_scores = model.score(
        data[FEED].filter("review_text <> ''").distinct(), "line_no"
    )
    expected = values(batch_scores, *scoring.SCORED_LINES.columns)
    assert values(snapshot[scoring.SCORED_LINES]) == expected
    assert values(queries.stream_sentiment_scoring(spark, data.root)) == expected

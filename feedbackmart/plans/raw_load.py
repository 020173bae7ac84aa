"""Load input lines into the raw customer, feedback and category tables.

Valid lines are deduplicated separately for each table, on that table's key. Null and existing
keys are skipped; for each new key, all values come from the earliest line. Existing rows are
never updated, so loads are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    min_by,
    raise_error,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from feedbackmart.functions.dates import parsed_dates, normalize_date
from feedbackmart.functions.measures import total
from feedbackmart.functions.rules import is_invalid, violations
from feedbackmart.functions.values import empty_text_as_null
from feedbackmart.operators.keyed import (
    KeyRanges,
    compute_key_ranges,
    get_pruning_keys,
    find_new_rows,
    deduplicate_lines,
    find_new_distinct_rows,
)
from feedbackmart.operators.lookup import join_dimensions
from feedbackmart.plans.intake import (
    Materializer,
    find_delivery,
    read_numbered_delivery,
    read_plain_delivery,
)
from feedbackmart.schema import (
    AMOUNT_COLUMNS,
    COLUMN_TYPES,
    DATE_COLUMNS,
    FEED,
    RAW_CATEGORY,
    RAW_CUSTOMER,
    RAW_FEEDBACK,
    RAW_TABLES,
    Table,
)
from feedbackmart.session import run_concurrently
from feedbackmart.sources.deliveries import (
    PARSE_ERRORS_TYPE,
    WHOLE_LINE_MARKER,
    Conventions,
    read_by_header,
)
from feedbackmart.sources.scratch import ScratchSpace
from feedbackmart.sources.store import Commit, Transaction, Store

_VIOLATION = (
    StructType().add("column_name", StringType()).add("rule_name", StringType())
)

QUARANTINE = Table("quarantined_lines", FEED.schema).extended(
    violations=ArrayType(_VIOLATION), unreadable=PARSE_ERRORS_TYPE
)
# Lines recovered from quarantine, with their dates as parsed during the replay.
RECOVERED_LINES = Table("recovered_lines", FEED.schema)
REFUSED_FILES = Table.of("refused_files", "file_id", "line_no", reason=StringType())


def with_lineage(table: Table) -> Table:
    """Extend a raw table's schema with lineage columns for the source line, file and job."""
    return table.extended("line_no", "file_id", loaded_by=StringType())


def validate_lines(feed: DataFrame, date_formats: Collection[str] = ()) -> DataFrame:
    """Add an ``is_valid`` column, unless the feed already has one.

    A line is valid if it has no rule violations and no parse errors in ``unreadable``. Dates that
    match ``date_formats`` are normalized to ``yyyy-MM-dd``; invalid lines keep their original values.
    A row without ``line_no`` cannot be ordered: it is invalid in file input and raises in table input.
    """
    if "is_valid" in feed.columns:
        return feed
    has_line_no = col("line_no").isNotNull()
    if "unreadable" not in feed.columns:
        feed = feed.withColumn("unreadable", array().cast(PARSE_ERRORS_TYPE))
        has_line_no = when(has_line_no, True).otherwise(
            raise_error("a row has no line_no")
        )
    is_valid = has_line_no & (size("unreadable") == 0) & ~is_invalid()
    if not date_formats:
        return feed.withColumn("is_valid", is_valid)
    normalized_dates = {
        column: normalize_date(column, date_formats) for column in DATE_COLUMNS
    }
    output_dates = {
        name: expr(f"if(is_valid, {name}, delivered.{name})") for name in DATE_COLUMNS
    }
    return (
        feed.withColumns({**normalized_dates, "delivered": struct(*DATE_COLUMNS)})
        .withColumn("is_valid", is_valid)
        .withColumns(
            {"violations": when(~col("is_valid"), violations()), **output_dates}
        )
        .drop("delivered")
    )


def load_files(
    path: str,
    store: Store,
    *,
    plain: bool = False,
    strict: bool = False,
    conventions: Conventions = Conventions(),
    on_read: Callable[[DataFrame], object] | None = None,
    keep: Materializer | None = None,
) -> Commit:
    """Load the CSV files under ``path`` that have not been loaded yet.

    ``plain`` reads files without line numbers; ``strict`` rejects any file with an invalid line.
    ``on_read`` is an audit callback that receives all lines after validation. It must consume them
    immediately, unless ``keep`` writes them to durable storage instead of the scratch folder.
    """
    txn = store.begin("raw_load")
    if delivery := find_delivery(path, txn):
        with ScratchSpace(store.spark) as scratch:

            def validate_and_materialize(df: DataFrame) -> DataFrame:
                # Plain files use a placeholder line_no until the rows of each file are counted.
                numbered = df.withColumn("line_no", lit(0)) if plain else df
                validated = validate_lines(numbered, conventions.date_formats)
                return (keep or scratch.keep)(
                    validated.drop("line_no") if plain else validated
                )

            reader = read_plain_delivery if plain else read_numbered_delivery
            read_feed = partial(reader, delivery, validate_and_materialize, conventions)
            feed, _ = run_concurrently(
                store.spark, [read_feed, partial(delivery.register, txn)]
            )
            if on_read:
                on_read(feed)
            stage_writes = _stage_whole_files if strict else stage_lines
            stage_writes(txn, feed)
    return txn.commit()


def replay_quarantine(store: Store, date_formats: Collection[str]) -> Commit:
    """Revalidate quarantined lines with additional date formats and load those that pass.

    Valid lines move to ``recovered_lines``; the rest stay quarantined with their remaining errors.
    Existing rows are never overwritten, even by an earlier line, and the replay is idempotent.
    """
    txn = store.begin("quarantine_replay")
    with ScratchSpace(store.spark) as scratch:
        lines = scratch.keep(validate_lines(txn[QUARANTINE], date_formats))
        jobs = [
            partial(_insert_new_rows, txn, lines, RAW_TABLES),
            partial(txn.append, RECOVERED_LINES, lines.filter("is_valid")),
            partial(txn.replace, QUARANTINE, _get_invalid_lines(lines)),
        ]
        run_concurrently(store.spark, jobs)
    return txn.commit()


def load_lines(feed: DataFrame, store: Store) -> Commit:
    """Load valid lines into the three raw tables and quarantine the rest, in one commit."""
    txn = store.begin("raw_load")
    stage_lines(txn, feed)
    return txn.commit()


def stage_lines(draft: Transaction, feed: DataFrame) -> None:
    """Stage the writes of :func:`load_lines` in a transaction that the caller commits."""
    profile = _profile_feed(draft, feed, RAW_TABLES)
    jobs = [
        partial(_quarantine, draft, feed, profile),
        partial(_insert_new_rows, draft, feed, RAW_TABLES, profile),
    ]
    run_concurrently(draft.store.spark, jobs)


def merge_table(feed: DataFrame, store: Store, table: Table) -> Commit:
    """Insert valid lines with new keys into a single raw table."""
    txn = store.begin(f"{table.name}_merge")
    _insert_new_rows(txn, feed, [table])
    return txn.commit()


def quarantine_lines(feed: DataFrame, store: Store) -> Commit:
    """Quarantine invalid lines with their rule violations, without loading the valid ones."""
    txn = store.begin("quarantine")
    _quarantine(txn, feed)
    return txn.commit()


def load_whole_files(feed: DataFrame, store: Store) -> Commit:
    """Load only fully valid files, and record each rejected file with its first invalid line."""
    txn = store.begin("raw_load_strict")
    _stage_whole_files(txn, feed)
    return txn.commit()


def file_outcomes(feed: DataFrame, commit: Commit) -> DataFrame:
    """Return the line counts, load status and inserted row counts for each file in a strict load."""
    count_columns = {
        RAW_CUSTOMER: "customers_added",
        RAW_FEEDBACK: "feedback_added",
        RAW_CATEGORY: "categories_added",
    }
    metric_dfs = [deduplicate_lines(feed, "file_id", is_invalid().alias("is_invalid"))]
    for table, name in count_columns.items():
        metric_dfs.append(
            commit.added[with_lineage(table)].select("file_id", lit(1).alias(name))
        )
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            metric_dfs,
        )
        .groupBy("file_id")
        .agg(
            count("line_no").alias("line_count"),
            count_if("is_invalid").alias("invalid_lines"),
            (count_if("is_invalid") == 0).alias("is_loaded"),
            *(total(name).alias(name) for name in count_columns.values()),
        )
    )


def line_outcomes(lines: DataFrame, commit: Commit) -> DataFrame:
    """Return each line's validation outcome, main values if accepted, and whether it added feedback."""
    outcome = (
        when(size("unreadable") > 0, "unreadable")
        .when(~col("is_valid"), "invalid")
        .otherwise("accepted")
    )
    value_columns = ("feedback_id", "age", "total_amount", "rating", "review_text")
    values = [
        when(col("is_valid"), col(c)).cast(COLUMN_TYPES[c]).alias(c)
        for c in value_columns
    ]
    inserted = commit.added[with_lineage(RAW_FEEDBACK)].select(
        "line_no", lit(True).alias("won")
    )
    return lines.join(inserted, "line_no", "left").select(
        "line_no",
        outcome.alias("outcome"),
        *values,
        isnotnull("won").alias("adds_feedback"),
    )


def load_by_header(path: str, store: Store, table: Table) -> Commit:
    """Load numbered files into one table, mapping columns by header and skipping column rules.

    Nothing is quarantined, so a malformed line fails the load.
    """
    target = table.extended("line_no")
    txn = store.begin(f"{table.name}_by_header")
    with ScratchSpace(store.spark) as scratch:
        df = read_by_header(
            store.spark, path, target, scratch.keep, required=["line_no"]
        )
        if (
            malformed_row := df.filter(size("unreadable") > 0)
            .select("file_path", "row_no")
            .first()
        ):
            raise ValueError(
                f"row {malformed_row.row_no} of {malformed_row.file_path} is unreadable"
            )
        candidates = df.select(target.columns)
        txn.append(target, find_new_rows(candidates, txn[table], table.key, "line_no"))
    return txn.commit()


def _stage_whole_files(draft: Transaction, feed: DataFrame) -> None:
    with ScratchSpace(draft.store.spark) as scratch:
        rejected = scratch.keep(_first_error_per_file(feed))
        flagged = join_dimensions(
            feed, optional={"file_id": rejected.drop("line_no")}, row_id="line_no"
        )
        accepted = flagged.filter(col("reason").isNull()).withColumn(
            "is_valid", lit(True)
        )
        newly_rejected = find_new_distinct_rows(
            rejected, draft[REFUSED_FILES], "file_id"
        )
        jobs = [
            partial(_insert_new_rows, draft, accepted, RAW_TABLES),
            partial(draft.append, REFUSED_FILES, newly_rejected),
        ]
        run_concurrently(draft.store.spark, jobs)


def _get_invalid_lines(feed: DataFrame) -> DataFrame:
    """Return invalid lines with their ``violations``, reusing any computed with extra date formats."""
    lines = validate_lines(feed).filter(~col("is_valid"))
    return (
        lines
        if "violations" in lines.columns
        else lines.withColumn("violations", violations())
    )


def _previously_quarantined_lines(draft: Transaction) -> DataFrame:
    return (
        draft[QUARANTINE]
        .select("line_no")
        .union(draft[RECOVERED_LINES].select("line_no"))
    )


def _profile_feed(
    draft: Transaction, feed: DataFrame, tables: Sequence[Table]
) -> KeyRanges:
    """Compute row counts, key ranges for valid lines and ``line_no`` ranges for invalid lines."""
    is_valid = col("is_valid")
    feed_keys = validate_lines(feed).select(
        is_valid,
        when(~is_valid, col("line_no")).alias("line_no"),
        *(when(is_valid, col(table.key)).alias(table.key) for table in tables),
    )
    existing = [
        _previously_quarantined_lines(draft),
        *(draft[table].select(table.key) for table in tables),
    ]
    return compute_key_ranges(
        feed_keys,
        get_pruning_keys(existing),
        delivered=lit(True),
        valid=is_valid,
        unnumbered=~is_valid & isnull("line_no"),
        **{f"with_{table.key}": isnotnull(table.key) for table in tables},
    )


def _quarantine(
    draft: Transaction, feed: DataFrame, measured: KeyRanges | None = None
) -> None:
    invalid = _get_invalid_lines(feed).select(QUARANTINE.columns)
    new_lines = find_new_distinct_rows(
        invalid, _previously_quarantined_lines(draft), "line_no", measured
    )
    if measured is None or measured.counts["unnumbered"]:
        unnumbered, existing = (
            df.filter("line_no IS NULL").withColumn(
                "content", xxhash64(*QUARANTINE.columns)
            )
            for df in (invalid, draft[QUARANTINE])
        )
        new_lines = new_lines.unionByName(
            unnumbered.join(existing, "content", "left_anti").drop("content")
        )
    draft.append(QUARANTINE, new_lines)


def _first_error_per_file(feed: DataFrame) -> DataFrame:
    violation = get("violations", 0)
    parse_error = get("unreadable", 0)
    reason = coalesce(
        when(
            parse_error.column_name == WHOLE_LINE_MARKER,
            "the line has too few or too many fields",
        ),
        concat(
            violation.column_name,
            lit(" breaks the "),
            violation.rule_name,
            lit(" rule"),
        ),
        concat(parse_error.column_name, lit(" is no number")),
        lit("the line has no number"),
    )
    errors = _get_invalid_lines(feed).withColumn("reason", reason)
    return errors.groupBy("file_id").agg(
        F.min("line_no").alias("line_no"),
        coalesce(min_by("reason", "line_no"), F.min("reason")).alias("reason"),
    )


def _insert_new_rows(
    draft: Transaction,
    feed: DataFrame,
    tables: Sequence[Table],
    measured: KeyRanges | None = None,
) -> None:
    """Append each table's new rows and record the input, invalid, null-key and duplicate counts."""
    validated = validate_lines(feed)
    measured = measured or _profile_feed(draft, validated, tables)
    amounts = {
        column: col(column).try_cast(COLUMN_TYPES[column]) for column in AMOUNT_COLUMNS
    }
    typed_df = empty_text_as_null(validated.filter("is_valid")).withColumns(
        {**parsed_dates(), **amounts, "loaded_by": lit(draft.job)}
    )

    def append_new_rows(table: Table) -> None:
        target = with_lineage(table)
        candidates = typed_df.select(target.columns)
        draft.append(
            target,
            find_new_rows(candidates, draft[table], table.key, "line_no", measured),
        )

    run_concurrently(
        draft.store.spark, [partial(append_new_rows, table) for table in tables]
    )
    input_count = measured.counts["delivered"]
    valid_count = measured.counts["valid"]
    draft.counts.update(
        delivered_rows=input_count, invalid_rows=input_count - valid_count
    )
    for table in tables:
        non_null_count = measured.counts[f"with_{table.key}"]
        draft.counts[f"{table.name}.null_keys"] = valid_count - non_null_count
        draft.counts[f"{table.name}.duplicates"] = (
            non_null_count - draft.counts[f"{table.name}.added"]
        )

"""Ingestion of incoming CSV files.

Regardless of size, every file is read as strings by Spark's CSV reader, with columns matched by
header and either LF or CRLF line endings. Values are cast afterwards, so a malformed row is
reported without failing the read or altering a value.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_, or_

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    broadcast,
    btrim,
    col,
    count,
    expr,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    struct,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, IntegralType, StringType, StructType

from feedbackmart.functions.dates import parsed_dates
from feedbackmart.functions.values import is_true
from feedbackmart.schema import Table
from feedbackmart.sources.files import uri_to_path
from feedbackmart.sources.formats import CSV, FileFormat

# One or more files, folders or glob patterns.
Paths = str | list[str]

# Header names that differ from their column name by more than case and separators.
HEADER_ALIASES = {"location": "customerlocation"}

MALFORMED_ROW_COLUMN = "damaged_row"
# Used as the column name in ``unreadable`` when a row has too few or too many fields.
WHOLE_LINE_MARKER = "(line)"
PARSE_ERRORS_TYPE = ArrayType(
    StructType().add("column_name", "string").add("text", "string")
)

_MAX_HEADER_LENGTH = 1 << 16
_SPLIT_KEY_COLUMNS = ["file_path", "file_block_start"]
_SPLIT_OFFSETS_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        **dict.fromkeys(["file_block_start", "start", "shift"], pa.int64()),
    }
)
# Spreadsheets and dataframe libraries export integers as, for example, 4.0.
_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)\.0*\s*\z"


@dataclass(frozen=True)
class Conventions:
    """Source-specific CSV parsing options.

    ``null_values``, such as ``NA``, mark missing numbers; they are left as is in string columns.
    ``date_formats`` are accepted besides ``yyyy-MM-dd``; see ``functions.dates.normalize_date``.
    ``line_breaks_in_texts`` allows multiline fields, so each file is read by a single task. When
    it is disabled, Spark splits large files, and a row with a multiline field is malformed.
    """

    null_values: Collection[str] = ()
    date_formats: Collection[str] = ()
    line_breaks_in_texts: bool = True

    @property
    def file_format(self) -> FileFormat:
        """The format to use with :func:`build_string_schema`. CRLF leaves a CR on the last field."""
        options = {
            "multiLine": str(self.line_breaks_in_texts),
            # With line ending auto-detection, the reader would convert CRLF inside a field to LF.
            "lineSep": "\n",
            "mode": "PERMISSIVE",
            "columnNameOfCorruptRecord": MALFORMED_ROW_COLUMN,
            # Spark validates a row's field count only when it parses every column.
            "columnPruning": "false",
        }
        return FileFormat(CSV.name, {**CSV.read_options, **options})


def build_string_schema(columns: Collection[str]) -> Table:
    """Columns as text, and the row itself where it has too few or too many fields."""
    return Table.of(
        "delivered_text",
        **dict.fromkeys([*columns, MALFORMED_ROW_COLUMN], StringType()),
    )


def cast_columns(
    raw_df: DataFrame, table: Table, null_values: Collection[str] = ()
) -> DataFrame:
    """Cast columns read with :func:`build_string_schema` to the types defined in ``table``.

    Values that fail to cast become null. Cast failures and malformed rows are recorded in
    ``unreadable`` as ``(column_name, text)``.
    """

    def build_error(name: str, raw_value: Column) -> Column:
        return struct(lit(name).alias("column_name"), raw_value.alias("text"))

    malformed_row = col(MALFORMED_ROW_COLUMN)
    temp_cols, output_cols = {}, {}
    checks = [
        (
            malformed_row.isNotNull(),
            build_error(WHOLE_LINE_MARKER, btrim(malformed_row, lit("\r\n"))),
        )
    ]
    for field in table.schema:
        if isinstance(field.dataType, StringType):
            continue
        raw_value = col(field.name)
        if null_values:
            raw_value = when(~raw_value.isin(*null_values), raw_value)
        cast_value = raw_value.try_cast(field.dataType)
        if isinstance(field.dataType, IntegralType):
            digits = when(
                raw_value.contains("."), regexp_extract(raw_value, _INTEGER_PATTERN, 1)
            )
            cast_value = digits.otherwise(raw_value).try_cast(field.dataType)
        name = f"_typed_{field.name}"
        temp_cols[name], output_cols[field.name] = cast_value, col(name)
        checks.append(
            (raw_value.isNotNull() & isnull(name), build_error(field.name, raw_value))
        )
    # array_compact and its children run without codegen, so keep casts out of it and skip valid rows.
    errors = array_compact(
        array([when(is_invalid, error) for is_invalid, error in checks])
    )
    has_error = reduce(or_, (is_invalid for is_invalid, _ in checks))
    output_cols["unreadable"] = when(has_error, errors).otherwise(array())
    return (
        raw_df.withColumns(temp_cols)
        .withColumns(output_cols)
        .drop(MALFORMED_ROW_COLUMN, *temp_cols)
    )


def with_typed_dates(feed_df: DataFrame) -> DataFrame:
    """Parse the date columns and set ``has_bad_date`` on rows where either fails to parse."""
    dates = parsed_dates()
    parse_failed = [
        (col(column) != "") & parsed.isNull() for column, parsed in dates.items()
    ]
    return feed_df.withColumns(
        {**dates, "has_bad_date": is_true(parse_failed[0] | parse_failed[1])}
    )


def read_by_header(
    spark: SparkSession,
    path: Paths,
    table: Table,
    keep: Callable[[DataFrame], DataFrame],
    required: Collection[str] = (),
    conventions: Conventions = Conventions(),
) -> DataFrame:
    """Read CSV files into the schema of ``table``, matching columns by header name.

    Missing columns are null, or raise an error if ``required``; extra columns are ignored.
    ``file_path`` and the 1-based ``row_no`` identify each row's source, and ``unreadable`` lists
    its parse errors (see :func:`cast_columns`).

    All files are parsed using the first file's header, and ``keep`` materialises the result; pass
    ``ScratchSpace.keep``. LF and CRLF files are read in the same pass. A file is parsed again only
    if it has a different header, or LF line endings and a last field that itself ends in a CR.
    """
    dfs, pending_paths, seen_headers = [], path, []
    while pending_paths:
        header = _read_first_header(spark, pending_paths, table)
        allow_any_eol = header.shows_row_end and header.cells not in seen_headers
        seen_headers.append(header.cells)
        parsed_df = keep(
            _parse_files(
                spark,
                pending_paths,
                header,
                table,
                required,
                conventions,
                allow_any_eol,
            )
        )
        splits = _collect_file_splits(parsed_df)
        dfs.append(_with_row_numbers(parsed_df, splits))
        pending_paths = [
            uri_to_path(uri) for uri in splits.file_path[~splits.fits].unique()
        ]
    return reduce(DataFrame.unionByName, dfs)


def strip_trailing_cr(column: str) -> Column:
    """Strip the CR that a CRLF line ending leaves on a row's last field."""
    value = col(column)
    stripped = nullif(left(value, length(value) - 1), lit(""))
    return when(value.endswith("\r"), stripped).otherwise(value)


@dataclass(frozen=True)
class _Header:
    """The header line of a file, without the trailing LF."""

    file_path: str
    line: str

    @cached_property
    def cells(self) -> dict[str, str]:
        """A mapping from the reader's positional column names to header names."""
        names, *_ = csv.reader(self.line.splitlines())
        return {f"cell_{index}": name for index, name in enumerate(names)}

    @property
    def shows_row_end(self) -> bool:
        """Whether the header parses differently with CRLF and LF. A CR after a quote is dropped."""
        return not self.line.removesuffix("\r").endswith('"')

    def is_repeated(self, allow_any_eol: bool) -> Column:
        """Return whether a row matches this header, including line ending unless ``allow_any_eol``."""
        *leading_names, last_name = self.cells.values()

        def matches_header(with_cr: bool) -> Column:
            expected = zip(self.cells, [*leading_names, last_name + "\r" * with_cr])
            return reduce(
                and_,
                (col(column).eqNullSafe(name or None) for column, name in expected),
            )

        retains_cr = self.line.endswith("\r") and self.shows_row_end
        if not allow_any_eol:
            return matches_header(retains_cr)
        return matches_header(retains_cr) | (
            matches_header(not retains_cr) & isnull(MALFORMED_ROW_COLUMN)
        )


def _read_first_header(spark: SparkSession, path: Paths, table: Table) -> _Header:
    """Return the header of the first file that has one, without reading any further."""
    first_row = (
        spark.read.text(path, lineSep="\n")
        .where(
            (col("_metadata.file_block_start") == 0)
            & (btrim("value", lit(" \r")) != "")
        )
        .select("_metadata.file_path", substring("value", 1, _MAX_HEADER_LENGTH))
        .first()
    )
    return _Header(*first_row) if first_row else _Header("", ",".join(table.columns))


def _normalize_column_name(name: str) -> str:
    normalized = re.sub(r"[\W_]", "", name).lower()
    return HEADER_ALIASES.get(normalized, normalized)


def _parse_files(
    spark: SparkSession,
    path: Paths,
    header: _Header,
    table: Table,
    required: Collection[str],
    conventions: Conventions,
    allow_any_eol: bool,
) -> DataFrame:
    """Parse every file using ``header`` and return all rows, including header rows.

    With ``allow_any_eol``, a trailing CR outside the header's source file is treated as part of
    the line ending and flagged in ``lost_cr``.
    """
    *leading_cols, last_col = header.cells
    is_header_source = (col("_metadata.file_path") == header.file_path) | (
        not header.file_path
    )
    is_eol_unknown = ~is_header_source & allow_any_eol
    may_be_crlf = is_eol_unknown | header.line.endswith("\r")
    fields = {column: col(column) for column in leading_cols}
    fields[last_col] = when(may_be_crlf, strip_trailing_cr(last_col)).otherwise(
        col(last_col)
    )
    fields_by_name = {
        _normalize_column_name(name): fields[column]
        for column, name in reversed(header.cells.items())
    }
    if missing_cols := sorted(
        name for name in required if _normalize_column_name(name) not in fields_by_name
    ):
        raise ValueError(
            f"the header {header.line[:500]!r} of {header.file_path} lacks {missing_cols}"
        )

    null_string = lit(None).cast("string")
    is_blank = col("cell_0").eqNullSafe("\r") & (
        col(MALFORMED_ROW_COLUMN).isNotNull() | (not leading_cols)
    )
    reader = conventions.file_format.reader(
        spark, build_string_schema(header.cells).schema
    )
    raw_df = (
        reader.load(path, header=False)
        .where(~is_blank)
        .select(
            *(
                fields_by_name.get(_normalize_column_name(name), null_string).alias(
                    name
                )
                for name in table.columns
            ),
            MALFORMED_ROW_COLUMN,
            struct("_metadata.file_path", "_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            (is_header_source | header.is_repeated(allow_any_eol)).alias("is_header"),
            (is_eol_unknown & is_true(col(last_col).endswith("\r"))).alias("lost_cr"),
        )
    )
    return cast_columns(raw_df, table, conventions.null_values)


def _collect_file_splits(parsed_df: DataFrame) -> pd.DataFrame:
    """Collect one row per file split; the size is bounded by the number of splits Spark planned.

    ``fits`` is true if the file starts with the expected header and had CRs stripped only if its
    header did too. ``shift`` is the offset from a row's position to its row number in the file.
    """
    aggregations = [
        F.min("position").alias("start"),
        min_by("is_header", "position").alias("opens"),
        min_by("lost_cr", "position").alias("is_crlf"),
        bool_or("lost_cr").alias("lost_cr"),
        count("*").alias("rows"),
    ]
    metadata_df = parsed_df.select("split.*", "position", "is_header", "lost_cr")
    splits = (
        metadata_df.groupBy(_SPLIT_KEY_COLUMNS)
        .agg(*aggregations)
        .toArrow()
        .to_pandas()
        .sort_values(_SPLIT_KEY_COLUMNS)
    )
    by_file = splits.groupby("file_path")
    row_offset = by_file.rows.cumsum() - splits.rows - splits.start
    is_intact = by_file.is_crlf.transform("first") | ~by_file.lost_cr.transform("any")
    return splits.assign(
        fits=by_file.opens.transform("first") & is_intact, shift=row_offset
    )


def _with_row_numbers(parsed_df: DataFrame, splits: pd.DataFrame) -> DataFrame:
    """Return the data rows of correctly parsed files, adding ``file_path`` and ``row_no``.

    If all files parsed correctly, the offsets are left-joined on their grouping key. Spark then
    eliminates the join from plans that do not use the row number, and skips reading the paths too.
    """
    valid_splits = pa.Table.from_pandas(
        splits[splits.fits], _SPLIT_OFFSETS_SCHEMA, preserve_index=False
    )
    splits_df = parsed_df.sparkSession.createDataFrame(valid_splits)
    headers_df = splits_df.where("start + shift = 0").select(
        col("start").alias("position")
    )
    offsets_df = splits_df.groupBy(struct(_SPLIT_KEY_COLUMNS).alias("split")).agg(
        F.min("shift").alias("shift")
    )
    return (
        parsed_df.join(broadcast(headers_df), "position", "left_anti")
        .join(broadcast(offsets_df), "split", "left" if splits.fits.all() else "inner")
        .withColumns(
            {"file_path": col("split.file_path"), "row_no": expr("position + shift")}
        )
        .drop("split", "position", "shift", "is_header", "lost_cr")
    )

"""File formats and reader/writer options for incoming files, stores and exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)

    def reader(self, spark: SparkSession, schema: StructType) -> DataFrameReader:
        return spark.read.format(self.name).schema(schema).options(**self.read_options)

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a folder that must not exist yet."""
        df.write.format(self.name).options(**self.write_options).save(path)


PARQUET = FileFormat("parquet")

# RFC 4180: a header line, quotes escaped by doubling, and backslashes treated literally.
_CSV_DIALECT = {"header": "true", "escape": '"'}

CSV = FileFormat(
    "csv",
    read_options={
        **_CSV_DIALECT,
        "multiLine": "true",
        # If this is unset, NUL is treated as an escape character and dropped from quoted fields.
        "charToEscapeQuoteEscaping": '"',
        # Fail on a mismatched header or an unparseable number instead of producing nulls.
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "emptyValue": "",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
)

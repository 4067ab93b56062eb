"""Input table schemas and readers.

Jobs take a ``TableReader``, a function that maps a table name to a DataFrame, so the same job
logic runs on Parquet tables, streams and delivered CSV files.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from farelens.operators.reshape import empty_table, union_by_name
from farelens.session import run_concurrently
from farelens.sources.csv_files import (
    InputError,
    cast_columns,
    check_lines,
    infer_csv_schema,
    normalize_names,
    parse_csv,
    read_csv,
    require_columns,
)
from farelens.sources.folders import Folder

TableReader = Callable[[str], DataFrame]

# Maps the amount columns in the 2009 files to their canonical names.
LEGACY_COLUMN_ALIASES = {
    "fare_amt": "fare_amount",
    "extra_amt": "extra_amount",
    "tip_amt": "tip_amount",
    "tolls_amt": "tolls_amount",
    "total_amt": "total_amount",
}

_TIMESTAMP_TYPES = {
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
}
_FEATURE_TYPES = {"passenger_count": "int", "trip_distance": "double"}
_METER_TYPES = {"rate_code": "int", "store_and_fwd_flag": "string"}
_ZONE_TYPES = {"pickup_zone_id": "bigint", "dropoff_zone_id": "bigint"}
_AMOUNT_TYPES = dict.fromkeys(LEGACY_COLUMN_ALIASES.values(), "double")
_TRIP_TYPES = {
    "vendor_code": "int",
    **_TIMESTAMP_TYPES,
    **_FEATURE_TYPES,
    **_METER_TYPES,
    **_ZONE_TYPES,
    "payment_type": "int",
    **_AMOUNT_TYPES,
}
_LEGACY_TRIP_TYPES = {
    "vintage": "int",
    "vendor_name": "string",
    **_TIMESTAMP_TYPES,
    **_FEATURE_TYPES,
}
_GREEN_EXTRA_TYPES = {"ehail_fee": "double", "trip_type": "int"}
_SCORING_TYPES = {
    "id": "bigint",
    "vintage": "int",
    "pickup_datetime": "timestamp_ntz",
    **_FEATURE_TYPES,
}
_INGESTION_TYPES = {"received_at": "timestamp_ntz"}

COLUMN_TYPES: dict[str, dict[str, str]] = {
    "yellow_trips": {"record_id": "bigint", **_TRIP_TYPES, **_INGESTION_TYPES},
    "green_trips": {
        "record_id": "bigint",
        **_TRIP_TYPES,
        **_GREEN_EXTRA_TYPES,
        **_INGESTION_TYPES,
    },
    "for_hire_rides": {
        "record_id": "bigint",
        "hvfhs_license_num": "string",
        "dispatching_base_num": "string",
        **_TIMESTAMP_TYPES,
        **_ZONE_TYPES,
        "sr_flag": "int",
        **_INGESTION_TYPES,
    },
    "yellow_train_2009": {
        **_LEGACY_TRIP_TYPES,
        "payment_type": "string",
        **dict.fromkeys(LEGACY_COLUMN_ALIASES, "double"),
    },
    "yellow_train_2011": {
        **_LEGACY_TRIP_TYPES,
        **_METER_TYPES,
        "payment_type": "string",
        **_AMOUNT_TYPES,
    },
    "yellow_train_recent": {"vintage": "int", **_TRIP_TYPES},
    "green_train": {"vintage": "int", **_TRIP_TYPES, **_GREEN_EXTRA_TYPES},
    "yellow_scoring": {**_SCORING_TYPES, "payment_type": "string"},
    "green_scoring": _SCORING_TYPES,
    "csv_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "fleet": "string",
        "vintage": "int",
        "file_role": "string",
        "line_text": "string",
    },
}


def get_table_schema(table: str) -> str:
    """Return a table's declared schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in COLUMN_TYPES[table].items())


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` (a file or folder) and cast it to its declared schema.

    The file schema is validated first, because Spark would read a missing column as all nulls.
    """
    path = f"{data_dir}/{table}.parquet"
    types = COLUMN_TYPES[table]
    df = spark.read.parquet(path)
    require_columns(df, types, path)
    return df.selectExpr(
        *[f"CAST({name} AS {dtype}) AS {name}" for name, dtype in types.items()]
    )


def make_table_reader(spark: SparkSession, data_dir: str) -> TableReader:
    """Return a reader for the Parquet tables in ``data_dir``."""
    return partial(read_table, spark, data_dir)


class CsvDelivery:
    """A folder of delivered CSV files with one subfolder per table.

    Tables with vintages are partitioned as ``<table>/vintage=<year>/``, and column names and order
    may differ between vintages. Each header is read once and cached. ``multiline`` lists the
    tables whose quoted values may contain line breaks. A malformed line fails the read, as in
    ``read_csv``.
    """

    def __init__(
        self, spark: SparkSession, path: str, multiline: Collection[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.multiline = multiline
        self._text: dict[str, DataFrame] = {}

    def require(self, table: str, columns: Iterable[str]) -> None:
        """Raise ``MissingColumnsError`` if any of the table's schemas lacks a required column."""
        for folder, df in self._layouts(table).items():
            require_columns(df, columns, f"{self.path}/{folder}")

    def read_inferred(self, table: str) -> DataFrame:
        """Read a table without vintages, inferring the schema from all its rows.

        Known columns are then cast to their declared types. Declared string columns are parsed
        directly as strings, so that codes such as ``007`` keep their leading zeros.
        """
        path = f"{self.path}/{table}"
        types = _canonical_types(table)
        inferred = read_csv(self.spark, path, multiline=table in self.multiline)
        schema = inferred.schema
        names = normalize_names(inferred, LEGACY_COLUMN_ALIASES).columns
        for field, name in zip(schema, names, strict=True):
            if types.get(name) == "string":
                field.dataType = StringType()
        df = parse_csv(self.spark, path, schema, table in self.multiline)
        return cast_columns(df.toDF(*names), types)

    def read_vintages(self, table: str) -> DataFrame:
        """Read each vintage using its own header and union them by canonical column name."""
        types = _canonical_types(table)
        vintages = [
            cast_columns(df, types).withColumn(
                "vintage", F.lit(int(folder.rpartition("=")[2]))
            )
            for folder, df in self._layouts(table).items()
        ]
        check_lines(self.spark, f"{self.path}/{table}", table in self.multiline)
        return union_by_name(vintages) if vintages else empty_table(self.spark, types)

    def _folders(self, table: str) -> list[str]:
        root = Folder(self.spark, self.path)
        if not root.find(table):
            raise FileNotFoundError(f"{self.path} has no folder {table}")
        if "vintage" not in COLUMN_TYPES[table]:
            return [table]
        visible_entries = root.find(f"{table}/[!._]*")
        for entry in visible_entries:
            if not entry.startswith(f"{table}/vintage="):
                raise InputError(
                    f"{self.path}/{entry} must lie in a folder vintage=<year>"
                )
        return visible_entries

    def _layouts(self, table: str) -> dict[str, DataFrame]:
        folders = self._folders(table)
        readers = [
            partial(self._read_text, folder, table in self.multiline)
            for folder in folders
        ]
        return dict(zip(folders, run_concurrently(self.spark, readers), strict=True))

    def _read_text(self, folder: str, multiline: bool) -> DataFrame:
        if folder not in self._text:
            path = f"{self.path}/{folder}"
            schema = infer_csv_schema(
                self.spark, path, infer_types=False, multiline=multiline
            )
            df = parse_csv(self.spark, path, schema, multiline)
            self._text[folder] = normalize_names(df, LEGACY_COLUMN_ALIASES)
        return self._text[folder]


def _canonical_types(table: str) -> dict[str, str]:
    return {
        LEGACY_COLUMN_ALIASES.get(name, name): dtype
        for name, dtype in COLUMN_TYPES[table].items()
    }

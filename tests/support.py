"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelens.operators.lookup import BROADCAST_SETTING
from farelens.session import session_setting
from farelens.sources.folders import Folder
from farelens.sources.tables import COLUMN_TYPES

NAN = math.nan

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def frame(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a small DataFrame without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_rows(path: Path, table: str, rows: Iterable[Mapping[str, object]]) -> None:
    """Write one Parquet file for an input table. Columns missing from a row are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in COLUMN_TYPES[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping[str, object]]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for table in COLUMN_TYPES:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


@contextmanager
def large_input_settings(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and partition coalescing to exercise large-input code paths."""
    with (
        session_setting(spark, BROADCAST_SETTING, 0),
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@contextmanager
def stop_at_write(table: str, published: bool = False) -> Iterator[None]:
    """Inject and expect a failure just before a table's commit, or just after if `published`."""
    create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        should_fail = folder.path.removesuffix("/_manifests").endswith(f"/{table}")
        if published or not should_fail:
            create_text(folder, name, text)
        if should_fail:
            raise RuntimeError("simulated stop")

    with (
        mock.patch.object(Folder, "create_text", create_text_or_fail),
        pytest.raises(Exception, match="simulated stop"),
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def pairwise_auc(scores: np.ndarray, is_positive: np.ndarray) -> float:
    """Return AUC as the fraction of positive-negative pairs ranked correctly; ties count half."""
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive, dtype=bool)
    return (
        float(np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2
    )


def compute_log_loss(
    design: np.ndarray, labels: np.ndarray, coefficients: np.ndarray
) -> float:
    """Return the total log loss for the given logistic regression coefficients."""
    return float(
        np.logaddexp(0, np.where(labels, -1, 1) * (design @ coefficients)).sum()
    )


def fit_reference_logistic(design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression in NumPy using damped Newton steps (step size 0.5)."""
    coefficients = np.zeros(design.shape[1])
    labels = np.asarray(labels, dtype=float)
    for _ in range(100):
        probabilities = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = design.T * (probabilities * (1 - probabilities)) @ design
        coefficients += (
            np.linalg.solve(hessian, design.T @ (labels - probabilities)) / 2
        )
    return coefficients


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the input tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return a result's rows as tuples, in a deterministic order."""
    table = _to_arrow(result)
    return _sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def assert_rows(
    result: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-7
) -> None:
    """Assert that a result has the expected rows in any order, with floats within tolerance."""
    actual_rows = collect_rows(result)
    expected_rows = _sort_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:20]}"
    for row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert _close(row, expected_row, tolerance), f"{row} instead of {expected_row}"


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that a result matches the column names, types and rows of the reference SQL."""
    actual = _to_arrow(result)
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows(actual, collect_rows(expected))


def _to_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by exact values, then rounded floats, so floating-point noise doesn't reorder rows."""

    def is_non_nan_float(value: object) -> bool:
        return isinstance(value, float) and not math.isnan(value)

    def sort_key(row: tuple) -> tuple:
        exact_values = ["" if is_non_nan_float(value) else repr(value) for value in row]
        return exact_values, [
            float(f"{value:.9g}") for value in row if is_non_nan_float(value)
        ]

    return sorted(rows, key=sort_key)


def _close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        pairs = zip(actual, expected, strict=True)
        return all(_close(a, b, tolerance) for a, b in pairs)
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 100
        )
    return actual == expected

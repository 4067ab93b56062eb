"""Compute one column in Python over Arrow batches, passing the other columns through."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_column(
    df: DataFrame,
    source: str,
    target: str,
    target_type: str,
    transform: Callable[[pa.Array], Iterable[pa.Array]],
    keep_source: bool = False,
) -> DataFrame:
    """Append ``target``, computed from ``source``, replacing any existing column of that name.

    ``transform`` receives one batch of the source column and may yield several smaller arrays.
    """
    df = df.drop(target)
    source_index = df.columns.index(source)
    keep_indices = [
        i for i in range(len(df.columns)) if keep_source or i != source_index
    ]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in transform(batch[source_index]):
                yield batch.select(keep_indices).slice(
                    offset, len(chunk)
                ).append_column("result", chunk)
                offset += len(chunk)

    # Use positional names: Spark's Arrow functions fail on some names, such as those with dots.
    renamed_df = df.toDF(*[f"column_{i}" for i in range(len(df.columns))])
    result_col = F.lit(None).cast(target_type).alias("result")
    schema = renamed_df.select(
        *[renamed_df[i] for i in keep_indices], result_col
    ).schema
    return renamed_df.mapInArrow(map_batches, schema).toDF(
        *[df.columns[i] for i in keep_indices], target
    )

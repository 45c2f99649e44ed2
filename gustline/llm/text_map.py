"""Run a numpy function over the texts of a DataFrame, slice by slice.

Spark partitions and ships the rows; the function sees one bounded slice of
texts at a time and returns new columns for it.  A single text longer than
the slice size forms a slice of its own, so texts are never cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SLICE_BYTES = 2 << 20


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``most`` bytes of text."""
    texts = batch.column(column)
    if batch.num_rows == 0:
        return
    size = np.asarray(pc.fill_null(pc.binary_length(texts), 0)).astype(np.int64)
    part = (np.cumsum(size) - size) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def raw_texts(texts: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def with_text_columns(df: DataFrame, function: Callable[[pa.Array], dict[str, object]],
                      new: str, text: str = "text", slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Append the columns that ``function`` computes from the text column.

    ``new`` is the DDL of the new columns.  Columns of ``df`` that have one
    of these names are replaced; all others pass through unchanged.
    """
    added = StructType.fromDDL(new)
    kept = df.drop(*added.names) if text not in added.names else df
    schema = StructType([*kept.schema.fields, *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, text, slice_bytes):
                got = function(rows.column(text))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, *(pa.array(got[n]) for n in added.names)],
                    names=[*rows.schema.names, *added.names])

    return kept.mapInArrow(run, schema)


def text_rows(df: DataFrame, key: str, text: str) -> DataFrame:
    """Only the key and the text, under the names ``doc_id`` and ``text``."""
    return df.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))

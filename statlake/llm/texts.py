"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 256


def id_remainder(doc_id: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of the id written as text: a split that needs no random state.  NULL for a NULL id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % F.lit(modulus)


def sampling_hash(*columns: str) -> Column:
    """A value spread evenly over [0, 1) that depends on the named columns only."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(1 << 30)) / F.lit(float(1 << 30))


def sample_about(rows: DataFrame, keys: list[str], limit: int, total: int) -> DataFrame:
    """About ``limit`` of ``total`` rows, chosen by a hash of ``keys``; all rows when there are fewer."""
    return rows if total <= limit else rows.filter(sampling_hash(*keys) < limit / total)


def python_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples of Python values, converted a few hundred at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(start, ROWS_AT_ONCE)
            yield from zip(*(column.to_pylist() for column in part.columns))


class RowBuffer:
    """Collects rows of Python values and hands them on as Arrow batches of bounded length."""

    def __init__(self, schema: pa.Schema, size: int = 5_000):
        self.schema, self.size, self.rows = schema, size, []

    def batches(self, last: bool = False) -> Iterator[pa.RecordBatch]:
        """The buffered rows as one batch once there are enough of them, or in any case if ``last``."""
        if self.rows and (last or len(self.rows) >= self.size):
            columns = [pa.array(values, type=field.type) for values, field in zip(zip(*self.rows), self.schema)]
            self.rows = []
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)

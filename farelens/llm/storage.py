"""Intermediate tables in the cluster's shared folder, and the smallest common row helpers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.session import shared_root

#: Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and read it back.

    The table cuts the lineage: a lost executor costs a reread, not a recomputation,
    and the optimiser sees the table's real size.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public tokenizer file; ``folder`` defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def remainder(column: str, modulus: int) -> Column:
    """crc32 of a column's text, modulo ``modulus``: a split of rows that never changes."""
    return F.crc32(F.col(column).cast("string")) % modulus


def texts_of(column: pa.ChunkedArray | pa.Array) -> list[str]:
    """A text column as a list, null as the empty text."""
    return [t or "" for t in column.to_pylist()]


def slices(texts: list, most: int = 3_000_000) -> Iterator[list]:
    """Runs of values of about ``most`` characters or bytes together, at least one value each."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


def fixed_sample(ids: DataFrame, most: int) -> DataFrame:
    """``most`` rows at most, the same ones in every run: those whose first column hashes lowest."""
    return ids.orderBy(F.xxhash64(ids.columns[0]), *ids.columns).limit(most)


def sliced(
    batches: Iterator[pa.RecordBatch], column: int, most: int = 3_000_000
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Short runs of rows with the values of one column, null as empty, to bound a task's memory."""
    for batch in batches:
        start = 0
        empty = b"" if pa.types.is_binary(batch.column(column).type) else ""
        for values in slices([value or empty for value in batch.column(column).to_pylist()], most):
            yield batch.slice(start, len(values)), values
            start += len(values)

"""Shared plumbing of the text operators: reading tables, Arrow batches of text, lineage cuts."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Texts per Arrow batch: a worker holds one batch at a time, so this bounds its memory for long texts.
TEXTS_PER_BATCH = 256

NO_BYTES = np.empty(0, dtype=np.uint8)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder that all executors share, as ``spark.checkpoint.dir`` names it.

    Only a local session without one gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="splitlab-checkpoint-"))
    return context.getCheckpointDir()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run's tables within the shared one."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared folder, so that a lost executor does not repeat the work behind it."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def utf8_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each string of an Arrow column, without copying; a null gives no bytes."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if data is None or not len(column):
        yield from (NO_BYTES for _ in range(len(column)))
        return
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)
    for start, end, valid in zip(ends[:-1].tolist(), ends[1:].tolist(), column.is_valid().to_pylist(), strict=True):
        yield raw[start:end] if valid else NO_BYTES


def map_texts(df: DataFrame, text_col: str, schema: str, of_text: Callable[[np.ndarray], tuple]) -> DataFrame:
    """``df`` without its text column, plus the columns of ``schema``: what ``of_text`` gives for each text's bytes."""
    from pyspark.sql.types import StructType

    small_batches(df.sparkSession)
    rest = [c for c in df.columns if c != text_col]
    added = StructType.fromDDL(schema)
    out = StructType([df.schema[c] for c in rest] + added.fields)
    names = added.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(out)
        for batch in batches:
            rows = [of_text(data) for data in utf8_rows(batch.column(text_col))]
            values = list(zip(*rows, strict=True)) if rows else [()] * len(names)
            arrays = [batch.column(c).cast(target.field(c).type) for c in rest]
            arrays += [pa.array(v, type=target.field(n).type) for n, v in zip(names, values, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema=target)

    return df.select(*rest, text_col).mapInArrow(run, out)

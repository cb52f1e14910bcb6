"""Shared plumbing: reading tables and adding columns computed from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 4_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Slices of a batch holding about ``chunk_bytes`` each; a longer text stands alone."""
    start = size = 0
    for i, length in enumerate(pc.fill_null(pc.binary_length(texts), 0).to_pylist()):
        if size and size + length > chunk_bytes:
            yield slice(start, i)
            start, size = i, 0
        size += length
    if start < len(texts):
        yield slice(start, len(texts))


def annotate_texts(
    df: DataFrame,
    text: str,
    keep: Sequence[str],
    fields: StructType,
    make: Callable[[], Callable[[list[str | None]], Sequence[Sequence]]],
) -> DataFrame:
    """Add columns computed from each text, batch by batch, without a shuffle.

    Returns ``row``, a struct of the kept columns, beside the new fields, so no name can clash.
    ``make`` runs once per task and returns the function from texts to one sequence per field.
    """
    place = list(keep).index(text) if text in keep else None  # a kept text travels once
    packed = df.select(
        F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
        *([F.col(f"`{text}`").alias("text")] if place is None else []),
    )
    schema = StructType([StructField("row", packed.schema["row"].dataType, False), *fields])
    types = [_arrow_type(f) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            texts = batch.column("text") if place is None else batch.column("row").field(place)
            for part in chunks(texts):
                values = function(texts[part].to_pylist())
                arrays = [pa.array(v, type=t) for v, t in zip(values, types, strict=True)]
                rows = batch.column("row")[part]
                yield pa.RecordBatch.from_arrays([rows, *arrays], names=["row", *fields.names])

    return packed.mapInArrow(run, schema)


def _arrow_type(field: StructField) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(field.dataType)

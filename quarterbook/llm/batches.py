"""Helpers for running vectorized Python UDFs over columns in size-limited slices."""

import pickle
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterbook.core.columns import with_column_no_pushdown
from quarterbook.llm.arrays import chunk_by_size

# Intermediate arrays are many times larger than the input text, so cap the bytes per slice.
SLICE_BYTES = 1 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8, as used by every operator."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def iter_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totaling at most ``limit`` bytes or list elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    return chunk_by_size(length_fn(column).fill_null(0).to_numpy(), limit)


class _PortableFunction:
    """Wrapper that unpickles as ``function``, even where this package is not installed."""

    def __init__(self, function: Callable):
        self._function = function

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._function),)


def broadcast_function(function: Callable) -> Broadcast:
    """Broadcast ``function`` and the model it is bound to, which must be bounded in size.

    Each Python worker deserializes them once and reuses them across tasks, including any caches.
    """
    return SparkSession.active().sparkContext.broadcast(_PortableFunction(function))


def sliced_udf(
    function: Callable[..., pa.Array], return_type: str, limit: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` on batch slices sized by its first argument."""
    broadcast_fn = broadcast_function(function)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_slices(columns[0], limit):
                yield broadcast_fn.value(*(column[row_slice] for column in columns))

    return F.arrow_udf(apply, return_type)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand the fields of ``struct_col`` into columns, replacing any with the same names.

    The struct is evaluated once per row, even if a downstream filter references its fields.
    """
    temp_name = temp_column_name()
    struct_df = with_column_no_pushdown(df, temp_name, struct_col)
    return (
        struct_df.drop(*struct_df.schema[temp_name].dataType.names)
        .select("*", f"{temp_name}.*")
        .drop(temp_name)
    )

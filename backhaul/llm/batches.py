"""Run numpy code over a column in Arrow batches of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from backhaul.functions.reuse import make_temp_column_name
from backhaul.llm.arrays import lengths_to_offsets, changes

# Intermediate arrays use several dozen times as much memory as the input text.
CHUNK_BYTES = 2 * 2**20

_ROW_BYTES = 256


def text_of(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def iter_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or list array. A slice exceeds `chunk_bytes` by at most its last value."""
    if pa.types.is_list(values.type):
        sizes = 8 * pc.list_value_length(values).fill_null(0).to_numpy().astype(
            np.int64
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        changes(lengths_to_offsets(sizes + _ROW_BYTES)[:-1] // chunk_bytes)
    )
    for start, stop in zip(starts, [*starts[1:], len(values)]):
        yield values[start:stop]


def add_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], Sequence],
    stays_loaded: bool = False,
) -> DataFrame:
    """Add the columns in `schema` by calling `compute`, which returns one array per column, on chunks of `source`.

    `compute` is broadcast along with any model it captures. Only the `source` column is sent to the Python workers.
    If `stays_loaded` is true, a worker's tasks share one deserialized copy of `compute`, including its caches.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))
    broadcast = df.sparkSession.sparkContext.broadcast(
        {"pickled": cloudpickle.dumps(compute)}
    )

    @F.arrow_udf(output_schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = broadcast.value.get("loaded") or cloudpickle.loads(
            broadcast.value["pickled"]
        )
        if stays_loaded:
            broadcast.value["loaded"] = func
        for batch in batches:
            for chunk in iter_chunks(batch):
                columns = [
                    pa.array(values).cast(field.type)
                    for values, field in zip(func(chunk), fields)
                ]
                yield pa.StructArray.from_arrays(columns, fields=fields)
            # Arrow's pool would otherwise retain this batch's memory on top of numpy's allocations for the next.
            pa.default_memory_pool().release_unused()

    result_col = make_temp_column_name(df, "computed")
    result_df = df.withColumn(result_col, process_batches(source))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)

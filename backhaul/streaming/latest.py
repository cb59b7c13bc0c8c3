"""Track the latest record per key in an out-of-order stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stream_latest_records(
    stream: DataFrame, key_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Emit each key's latest record by `order_col`, in the batch where it arrives. Use with `run_foreach_batch`.

    Spark's state store holds one record per key. Stale or duplicate records change nothing and produce no output.
    """
    # current_timestamp() is the micro-batch timestamp, which stays the same when the batch is replayed.
    batch_time = F.unix_millis(F.current_timestamp())
    sort_key = F.struct(
        order_col,
        (-batch_time).alias("earliness"),
        F.struct(*stream.columns).alias("row"),
    )
    latest_df = (
        stream.select(*key_cols, sort_key.alias("rank"))
        .groupBy(*key_cols)
        .agg(F.max("rank").alias("winner"))
    )
    return latest_df.where(F.col("winner.earliness") == -batch_time).select(
        "winner.row.*"
    )

"""Filter, sort, paginate and count in one call, for application-style list queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.operators.ordered import page


def find_by(
    df: DataFrame,
    filters: Mapping[str, object],
    sort_keys: Sequence[str],
    offset: int = 0,
    limit: int | None = None,
    required: bool = False,
) -> DataFrame:
    """Return a page of rows matching the equality `filters`, with `position` and the `total_count` of matches.

    None matches null. Prefix a sort key with '-' for descending order. Nulls sort lowest, and the last sort key
    must be unique. Raises `LookupError` if `required` is set and no rows match. The count scans `df` a second time.
    """
    for name, value in filters.items():
        df = df.where(F.col(name).eqNullSafe(value))
    if required and df.isEmpty():
        raise LookupError(f"No row matches {dict(filters)}")
    sort_exprs = [
        F.desc(key[1:]) if key.startswith("-") else F.asc(key) for key in sort_keys
    ]
    return page(df, sort_exprs, offset, limit).withColumn(
        "total_count", df.agg(F.count("*")).scalar()
    )

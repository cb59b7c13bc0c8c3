"""Label rows by named conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items()),
        F.lit(None).cast("string")
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as an array."""
    names = F.array(
        *(
            F.when(condition, name).otherwise("")
            for name, condition in conditions.items()
        )
    )
    return F.array_remove(names.cast("array<string>"), "")

"""Extract typed records from workbook sheets, using each sheet's header row to map columns to fields."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions.labels import all_matching_labels, first_matching_label
from backhaul.functions.reuse import with_computed
from backhaul.operators.constraints import any_of
from backhaul.operators.joins import skew_safe_join
from backhaul.sources.workbook_reader import parse_cell

SHEET_KEY_COLUMNS = ["file_id", "sheet_no"]


class SheetField(NamedTuple):
    """Mapping from a column `header` to a field `name` and `type` (bigint, double, boolean, date or string)."""

    header: str
    name: str
    type: str


def _get_typed_value(cell: Column, expected_type: str) -> Column:
    """Return the cell's value if it has the expected type, else null. Other types are not coerced."""
    parsed = parse_cell(cell, F.col("from_1904"))
    decimal_value = cell["stored"].try_cast("decimal(38,18)")
    number = F.when(
        (cell["kind"] == "n") & ~cell["date_format"], parsed["number_value"]
    )
    values_by_type = {
        "bigint": F.when(
            (number % 1 == 0) & (decimal_value % 1 == 0),
            decimal_value.try_cast("bigint"),
        ),
        "double": number,
        "boolean": F.when(
            parsed["cell_type"] == "boolean", parsed["number_value"] == 1
        ),
        "date": parsed["date_value"],
        "string": parsed["text_value"],
    }
    if expected_type not in values_by_type:
        raise ValueError(
            f"A field's type is one of {', '.join(values_by_type)}, not {expected_type!r}"
        )
    return values_by_type[expected_type]


def detect_sheet_layouts(rows: DataFrame, fields: Sequence[SheetField]) -> DataFrame:
    """Return each sheet's `columns` (the leftmost column matching each field's header) and `missing_headers`."""
    cells = rows.where("row_no <= 1").select(
        *SHEET_KEY_COLUMNS, "row_no", F.inline_outer("cells")
    )
    header = F.expr("if(row_no = 1 AND kind NOT IN ('n', 'b'), stored, NULL)")
    columns = [
        F.min(F.when(header == field.header, F.col("col_no"))) for field in fields
    ]
    missing = all_matching_labels(
        {field.header: column.isNull() for field, column in zip(fields, columns)}
    )
    return cells.groupBy(*SHEET_KEY_COLUMNS).agg(
        F.array(*columns).alias("columns"), missing.alias("missing_headers")
    )


def extract_typed_records(
    rows: DataFrame, layouts: DataFrame, fields: Sequence[SheetField]
) -> DataFrame:
    """Return a record for each data row with a value in a mapped column, skipping sheets with missing headers.

    Its `outcome` is 'mistyped' if a value has the wrong type, else 'incomplete' if one is missing, else 'ok'.
    """
    data_rows = skew_safe_join(
        rows.where("row_no > 1"),
        layouts.where("size(missing_headers) = 0"),
        SHEET_KEY_COLUMNS,
    )
    mapped_cells = F.expr(
        "transform(columns, place -> get(filter(cells, cell -> cell.col_no = place), 0))"
    )
    non_empty_rows = with_computed(data_rows, "_picked", mapped_cells).where(
        "exists(_picked, cell -> cell IS NOT NULL)"
    )
    cells = {field.name: F.col("_picked")[index] for index, field in enumerate(fields)}
    values = (
        _get_typed_value(cells[field.name], field.type).alias(field.name)
        for field in fields
    )
    error_checks = {
        "mistyped": any_of(
            [cell.isNotNull() & F.col(name).isNull() for name, cell in cells.items()]
        ),
        "incomplete": any_of([cell.isNull() for cell in cells.values()]),
    }
    records = non_empty_rows.select(*SHEET_KEY_COLUMNS, "row_no", "_picked", *values)
    return records.withColumn(
        "outcome", F.coalesce(first_matching_label(error_checks), F.lit("ok"))
    ).drop("_picked")

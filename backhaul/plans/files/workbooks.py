"""Import and export XLSX workbooks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.operators.sales import join_customer_names
from backhaul.operators.sheet_records import (
    SheetField,
    detect_sheet_layouts,
    extract_typed_records,
)
from backhaul.plans import job
from backhaul.scratch import checkpoint, resolve_output_folder
from backhaul.sources import workbook_reader, workbook_writer
from backhaul.sources.files import scan_files
from backhaul.sources.outputs import (
    accepted,
    new_version,
    publish,
    publish_all,
    publish_with_quarantine,
    write_report,
    superseded,
)
from backhaul.sources.tables import read_table
from backhaul.sources.workbook_reader import parse_cell
from backhaul.sources.workbook_writer import MAX_SHEET_ROWS, SheetColumn

ORDER_SHEET_COLUMNS = (
    SheetColumn("ID", "order_id", 20),
    SheetColumn("姓名", "customer_name", 30),
    SheetColumn("日期", "order_date", 30),
    SheetColumn("金额", "total_amount", 50),
)
PERSON_FIELDS = (
    SheetField("ID", "person_id", "bigint"),
    SheetField("姓名", "name", "string"),
    SheetField("出生日期", "birthday", "date"),
    SheetField("手机号", "phone", "string"),
)


def _read_sheet_rows(spark: SparkSession, data_dir: str, folder: bool) -> DataFrame:
    return scan_files(
        spark,
        data_dir,
        folder,
        [".xlsx"],
        workbook_reader.sheet_rows,
        workbook_reader.ROWS,
    )


@job
def read_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: bool = False,
) -> DataFrame:
    """Import XLSX workbooks as one table of typed cells.

    Returns one row per non-empty cell, with its sheet, row and column. Its type is 'text', 'number', 'boolean' or
    'date'; formulas use their cached result. Unreadable workbooks produce no cells and are quarantined.
    """
    rows = _read_sheet_rows(spark, data_dir, folder)
    value_columns = parse_cell(F.col("cell"), F.col("from_1904"))
    cells = (
        rows.withColumn("cell", F.explode_outer("cells"))
        .where("cell IS NOT NULL OR sheet_no IS NULL")
        .withColumns(
            {
                **value_columns,
                "reason": F.when(F.col("sheet_no").isNull(), "unreadable"),
            }
        )
        .select(
            "file_id",
            "sheet_no",
            "row_no",
            "cell.col_no",
            "sheet_name",
            *value_columns,
            "reason",
        )
    )
    return accepted(
        publish_with_quarantine(
            cells, f"{resolve_output_folder(spark, out_dir)}/cells", "reason"
        )
    ).drop("reason")


@job
def import_workbook_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    fields: Sequence[Sequence[str]] = PERSON_FIELDS,
    folder: bool = False,
) -> DataFrame:
    """Import workbook rows as typed records, mapping columns to fields by header.

    `fields` lists each header with its field name and type. Values of the wrong type become null, and `outcome` marks
    each record as 'ok', 'incomplete' or 'mistyped'. Unreadable workbooks, and sheets whose first row is missing a
    required header, produce no records and are listed in `skipped`.
    """
    fields = [SheetField(*field) for field in fields]
    rows = checkpoint(_read_sheet_rows(spark, data_dir, folder))
    layouts = detect_sheet_layouts(rows, fields)
    invalid_sheets = (
        layouts.where("size(missing_headers) > 0")
        .drop("columns")
        .withColumn("reason", F.lit("missing_headers"))
    )
    unreadable_files = rows.where("sheet_no IS NULL").selectExpr(
        "file_id", "'unreadable' AS reason"
    )
    tables = {
        "records": extract_typed_records(rows, layouts, fields),
        "skipped": invalid_sheets.unionByName(unreadable_files, True),
    }
    return publish_all(tables, resolve_output_folder(spark, out_dir))["records"]


@job
def write_workbooks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Export each day's orders as an XLSX workbook, and list the files in a manifest.

    Orders are sorted by ID and roll over to a new sheet after `sheet_rows` rows. Returns the orders as read back from
    the files. Each run writes to its own folder, which the report lists along with the `superseded` folders of
    previous runs.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    customers = read_table(spark, data_dir, "shop_customers")
    orders = checkpoint(
        join_customer_names(
            customers, read_table(spark, data_dir, "shop_orders"), "left"
        )
    )
    file_name = F.concat(
        F.lit("orders-"), F.date_format("order_date", "yyyyMMdd"), F.lit(".xlsx")
    )
    with new_version(spark, f"{out_dir}/workbooks", orders.schema) as version_dir:
        written_files = workbook_writer.write_workbooks(
            orders,
            version_dir,
            file_name,
            "order_id",
            "orders",
            ORDER_SHEET_COLUMNS,
            sheet_rows,
        )
        manifest = publish(
            written_files.withColumn("folder", F.lit(version_dir)),
            f"{out_dir}/manifest",
        )
    write_report(
        spark,
        out_dir,
        folder=version_dir,
        superseded=superseded(spark, f"{out_dir}/workbooks"),
    )
    position_expr = f"(sheet_no - 1) * {sheet_rows - 1} + row_no - 1 AS position"
    exported = workbook_writer.read_export(
        manifest, version_dir, ORDER_SHEET_COLUMNS, orders.schema
    )
    return exported.selectExpr(
        "order_id",
        "workbook",
        position_expr,
        "customer_name",
        "order_date",
        "total_amount",
    )

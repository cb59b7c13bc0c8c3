"""Export tables as XLSX workbooks and read those exports back.

Spark numbers the rows, renders them as XML and sorts them. Each write task only streams the rows into its files.
"""

import itertools
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, NumericType, StructType

from backhaul.functions.paths import file_name
from backhaul.operators import ordered
from backhaul.session import get_shuffle_partitions
from backhaul.sources.files import Folder
from backhaul.sources.folders import resolve_uri

# XLSX limits: the maximum rows per sheet, and the smallest number that exceeds a cell's 15-digit precision.
MAX_SHEET_ROWS = 1_048_576
_EXCEL_PRECISION_LIMIT = 10**15

# Namespaces and content types of Office Open XML (ECMA-376).
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_CONTENT_TYPE_TEMPLATE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"
)

# Style 0 is the default and style 1 is the date format.
_STYLES_XML = f"""<styleSheet xmlns="{_SPREADSHEET_NS}">
<fonts count="1"><font/></fonts><fills count="1"><fill><patternFill patternType="none"/></fill></fills>
<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>
<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>"""


@dataclass(frozen=True)
class SheetColumn:
    header: str
    source: str
    width: float


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _escape_xml_text(text: Column) -> Column:
    """Escape text for a cell, encoding characters that XML cannot preserve as `_xHHHH_`."""
    escaped = F.regexp_replace(text, r"_(?=x\p{XDigit}{4})", "_x005F_")
    for special_char in "&<>":
        escaped = F.replace(escaped, F.lit(special_char), F.lit(escape(special_char)))
    invalid_chars = F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\x00-\x08\x0b-\x1f\x{FFFE}\x{FFFF}]"), 0)
    )
    return F.aggregate(
        invalid_chars,
        escaped,
        lambda acc, char: F.replace(
            acc, char, F.format_string("_x%04X_", F.ascii(char))
        ),
    )


def _build_cell_xml(index: int, value: Column, data_type: DataType) -> Column:
    """Build the XML for a cell in row `row_no`, or null if the value is null."""
    cell_prefix = F.concat(
        F.lit(f'<c r="{_column_letters(index)}'),
        F.col("row_no").cast("string"),
        F.lit('"'),
    )

    def build_cell(opening: str, content: Column, closing: str = "</v>") -> Column:
        return F.concat(
            cell_prefix, F.lit(opening), content.cast("string"), F.lit(f"{closing}</c>")
        )

    text_cell = build_cell(
        ' t="inlineStr"><is><t xml:space="preserve">',
        _escape_xml_text(value.cast("string")),
        "</t></is>",
    )
    if isinstance(data_type, DateType):
        serial = F.datediff(value, F.lit("1899-12-30"))
        return F.when(serial > 60, build_cell(' s="1"><v>', serial)).otherwise(
            build_cell(' s="1" t="d"><v>', value)
        )
    if isinstance(data_type, NumericType):
        return F.when(
            F.abs(value.cast("double")) < _EXCEL_PRECISION_LIMIT,
            build_cell("><v>", value),
        ).otherwise(text_cell)
    return (
        build_cell(' t="b"><v>', value.cast("int"))
        if isinstance(data_type, BooleanType)
        else text_cell
    )


def _build_sheet_header_xml(columns: Sequence[SheetColumn]) -> str:
    widths = (
        f'<col min="{n}" max="{n}" width="{column.width}" customWidth="1"/>'
        for n, column in enumerate(columns, 1)
    )
    headers = (
        f'<c r="{_column_letters(n)}1" t="inlineStr"><is><t>{escape(column.header)}</t></is></c>'
        for n, column in enumerate(columns)
    )
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><cols>{"".join(widths)}</cols><sheetData><row r="1">{"".join(headers)}</row>'


def _build_relationships_xml(targets: Sequence[tuple[str, str]]) -> str:
    relationships = (
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{part_type}" Target="{part}"/>'
        for n, (part_type, part) in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(relationships)}</Relationships>'


def _build_package_parts(sheet_name: str, sheet_count: int) -> dict[str, str]:
    """Build the XML for every workbook part except the worksheets, keyed by archive path."""
    sheet_numbers = range(1, sheet_count + 1)
    parts = [
        *(("worksheet", f"worksheets/sheet{n}.xml") for n in sheet_numbers),
        ("styles", "styles.xml"),
    ]
    sheet_elements = (
        f'<sheet name={quoteattr(f"{sheet_name} ({n})" if n > 1 else sheet_name)} sheetId="{n}" r:id="rId{n}"/>'
        for n in sheet_numbers
    )
    overrides = (
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE_TEMPLATE.format(part_type)}"/>'
        for part_type, part in [("sheet.main", "workbook.xml"), *parts]
    )
    rels_content_type = '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">{rels_content_type}{"".join(overrides)}</Types>',
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{"".join(sheet_elements)}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(parts),
        "xl/styles.xml": _STYLES_XML,
    }


def _iter_sheet_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, list[bytes]]]:
    """Split each batch into chunks of consecutive rows per sheet, yielding (workbook, sheet number, XML rows)."""
    for batch in batches:
        rows = zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )
        for (name, sheet_no), chunk in itertools.groupby(rows, itemgetter(0, 1)):
            yield name, sheet_no, [xml for _, _, xml in chunk]


def _write_archive(
    file, chunks: Iterable[tuple], header_xml: str, sheet_name: str
) -> dict:
    """Stream a workbook's sorted chunks from `_iter_sheet_chunks` to `file` and return its sheet and row counts."""
    sheet_count = row_count = 0
    with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        for sheet_count, sheet_chunks in itertools.groupby(chunks, itemgetter(1)):
            with archive.open(
                f"xl/worksheets/sheet{sheet_count}.xml", "w", force_zip64=True
            ) as sheet:
                sheet.write(header_xml.encode())
                for _, _, rows in sheet_chunks:
                    sheet.write(b"".join(rows))
                    row_count += len(rows)
                sheet.write(b"</sheetData></worksheet>")
        for name, xml in _build_package_parts(sheet_name, sheet_count).items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return {"sheets": sheet_count, "row_count": row_count}


def write_workbooks(
    df: DataFrame,
    root: str,
    workbook: Column,
    order_col: str,
    sheet_name: str,
    columns: Sequence[SheetColumn],
    sheet_rows: int = MAX_SHEET_ROWS,
) -> DataFrame:
    """Write one file per value of `workbook` under `root`. Rows beyond a sheet's capacity overflow to new sheets.

    Returns a manifest of `workbook`, `sheets` and `row_count`. The files are written lazily, when it is evaluated.
    """
    root_uri = resolve_uri(df.sparkSession, root, create=True)
    header_xml = _build_sheet_header_xml(columns)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(root_uri)
        for name, workbook_chunks in itertools.groupby(
            _iter_sheet_chunks(batches), itemgetter(0)
        ):
            with folder.create(f"/{name}") as file:
                counts = _write_archive(file, workbook_chunks, header_xml, sheet_name)
            yield pa.RecordBatch.from_pylist([{"workbook": name, **counts}])

    named_df = df.withColumn("workbook", file_name(workbook))
    numbered_df = ordered.with_running_values(
        named_df, ["workbook"], [order_col], {"nth": ordered.row_count()}
    ).selectExpr(
        "*",
        f"(nth - 1) DIV {sheet_rows - 1} + 1 AS sheet_no",
        f"(nth - 1) % {sheet_rows - 1} + 2 AS row_no",
    )
    source_cols = [column.source for column in columns]
    cells = (
        _build_cell_xml(index, F.col(source), df.schema[source].dataType)
        for index, source in enumerate(source_cols)
    )
    xml = F.concat_ws(
        "", F.lit('<row r="'), "row_no", F.lit('">'), *cells, F.lit("</row>")
    )
    rendered_df = numbered_df.select(
        "workbook", "sheet_no", "row_no", xml.cast("binary").alias("xml")
    )
    partitioned_df = rendered_df.repartition(
        get_shuffle_partitions(df.sparkSession), "workbook"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "workbook", "sheet_no", "row_no"
    ).drop("row_no")
    return sorted_df.mapInArrow(
        write_partition, "workbook string, sheets long, row_count long"
    )


def _parse_cell_value(index: int, row_xml: Column, data_type: DataType) -> Column:
    """Parse a cell's value from the XML of its row. This is the inverse of `_build_cell_xml`."""
    cell_prefix = f'<c r="{_column_letters(index)}'
    raw_value = F.get(
        F.regexp_extract_all(
            row_xml, F.lit(rf'{cell_prefix}\d+"[^>]*>(?:<v>|<is><t[^>]*>)([^<]*)'), 1
        ),
        0,
    )
    if isinstance(data_type, DateType):
        return F.coalesce(
            F.date_add(F.lit("1899-12-30"), raw_value.try_cast("int")),
            raw_value.cast("date"),
        )
    if isinstance(data_type, (NumericType, BooleanType)):
        return raw_value.cast(data_type)

    def unescape_token(token: Column) -> Column:
        return F.when(
            token.startswith("_x"),
            F.decode(F.unhex(F.substring(token, 3, 4)), "UTF-16BE"),
        ).otherwise(token)

    text = F.array_join(
        F.transform(
            F.regexp_extract_all(raw_value, F.lit("_x[0-9A-F]{4}_|_|[^_]+"), 0),
            unescape_token,
        ),
        "",
    )
    for special_char in "<>&":
        text = F.replace(text, F.lit(escape(special_char)), F.lit(special_char))
    return text.cast(data_type)


def read_export(
    manifest: DataFrame, root: str, columns: Sequence[SheetColumn], schema: StructType
) -> DataFrame:
    """Read the files in a `write_workbooks` manifest, adding `workbook`, `sheet_no` and `row_no` to each row.

    `schema` provides the column types. Sheets are decompressed in parallel, one block at a time.
    """
    spark = manifest.sparkSession
    root_uri = resolve_uri(spark, root)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = Folder(root_uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with folder.open(f"/{entry['workbook']}") as file:
                sheet, remainder = (
                    zipfile.ZipFile(file).open(
                        f"xl/worksheets/sheet{entry['sheet_no']}.xml"
                    ),
                    b"",
                )
                while block := sheet.read(2**20):
                    *rows, remainder = (remainder + block).split(b"</row>")
                    keys = {
                        name: pa.repeat(value, len(rows))
                        for name, value in entry.items()
                    }
                    yield pa.record_batch({**keys, "xml": pa.array(rows, pa.string())})

    sheets = manifest.selectExpr("workbook", "explode(sequence(1, sheets)) AS sheet_no")
    xml_df = sheets.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_partition, "workbook string, sheet_no long, xml string"
    )
    xml = F.col("xml")
    values = (
        _parse_cell_value(n, xml, schema[column.source].dataType).alias(column.source)
        for n, column in enumerate(columns)
    )
    row_no = F.split_part(xml, F.lit('"'), F.lit(2)).cast("long")
    # The header row is prefixed with the sheet's opening tags, so this filter drops it.
    return xml_df.where(xml.startswith("<row ")).select(
        "workbook", "sheet_no", row_no.alias("row_no"), *values
    )

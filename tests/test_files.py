"""Tests using real directories, archives, text datasets and workbooks. The corrupt files are synthetic."""

import gzip
import hashlib
import io
import os
import tracemalloc
import zipfile
from datetime import date, datetime
from pathlib import Path
from xml.dom import minidom

import pytest

from backhaul.functions.codecs import iter_decompressed_blocks
from backhaul.operators.access_logs import log_blocks
from backhaul.plans.files import contents, packages, trees, workbooks
from backhaul.sources.files import Folder, save_files
from backhaul.sources.outputs import (
    accepted,
    read_latest_report,
    quarantined,
    read_published,
)
from backhaul.sources.text import append_lines, overwrite_lines, read_lines
from tests.models import files as model
from tests.support import Tables, assert_rows, at, collect_rows

FILES = {
    "/a.txt": "汉字 foo".encode(),
    "/.hidden.txt": b"",
    "/_build/说 明/b.md": "😀".encode(),
}


@pytest.fixture
def folder(tmp_path) -> Path:
    root = tmp_path / "my files"
    for path, content in FILES.items():
        file = root / path[1:]
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
        os.utime(file, (86_400, 86_400))
    return root


def test_inventory_includes_hidden_and_empty_files(spark, folder):
    entries = [(path, "file", 1, len(content)) for path, content in FILES.items()]
    entries += [
        ("/", "directory", 3, 14),
        ("/_build", "directory", 1, 4),
        ("/_build/说 明", "directory", 1, 4),
    ]
    assert_rows(
        trees.file_inventory(spark, str(folder), folder=True),
        [(*entry, datetime(1970, 1, 2)) for entry in entries],
    )


def test_tree_diff_detects_changes_since_previous_run(spark, folder, out_dir):
    assert trees.file_tree_diff(spark, str(folder), out_dir, folder=True).isEmpty()
    (folder / "a.txt").write_text("edited")
    # Files with unchanged size and mtime are not reread, so this edit is not detected.
    (folder / "_build/说 明/b.md").write_text("same")
    os.utime(folder / "_build/说 明/b.md", (86_400, 86_400))
    (folder / ".hidden.txt").rename(folder / "shown.txt")
    expected = [
        ("/a.txt", "changed"),
        ("/.hidden.txt", "deleted"),
        ("/shown.txt", "created"),
    ]
    assert_rows(
        trees.file_tree_diff(spark, str(folder), out_dir, folder=True), expected
    )


def test_gzip_writes_standard_archives_and_preserves_source_files(
    spark, folder, out_dir
):
    contents.gzip_files(spark, str(folder), out_dir, folder=True)
    manifest = collect_rows(
        read_published(spark, f"{out_dir}/manifest").select("gz_path", "archive")
    )
    decompressed = {
        path: gzip.decompress(Path(out_dir, "archives", name).read_bytes())
        for path, name in manifest
    }
    assert decompressed == {
        "/a.txt.gz": (folder / "a.txt").read_bytes(),
        "/.hidden.txt.gz": b"",
    }


def test_decompresses_more_than_one_gib_without_data_loss(spark, tables, out_dir):
    block = b"x" * (2**22 - 1) + b"\n"
    digest = hashlib.md5()
    archive = gzip.compress(block) * 257 + gzip.compress(b"end")
    for chunk in [block] * 257 + [b"end"]:
        digest.update(chunk)
    tables.add(
        "stored_files",
        [
            (1, at(0), "/a.gz", None, archive),
            (2, at(0), "/cut.gz", None, archive[:9_000]),
        ],
    )
    expected = [
        (1, "/a", True, 257 * 2**22 + 3, digest.hexdigest()),
        (2, "/cut", False, None, None),
    ]
    assert_rows(contents.gunzip_files(spark, tables.path, out_dir), expected)
    parts_df = read_published(spark, f"{out_dir}/files")
    assert accepted(parts_df).count() == 257 * 4 + 1
    assert_rows(quarantined(parts_df).select("content"), [(archive[:9_000],)])

    tracemalloc.start()
    block_tails = [
        (first_line, text[-3:])
        for first_line, text in log_blocks(1, "a.log.gz", io.BytesIO(archive))
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        block_tails == [*((line, "xx\n") for line in range(1, 258)), (258, "end")]
        and peak_bytes < 2**27
    )


@pytest.mark.parametrize("size", [2**20 - 1, 2**20, 2**20 + 1, 3 * 2**20])
def test_gzip_members_are_not_truncated_at_block_boundaries(size):
    assert b"".join(
        iter_decompressed_blocks(io.BytesIO(gzip.compress(bytes(size)) * 2))
    ) == bytes(2 * size)


def test_text_is_converted_to_gbk_where_possible(spark, folder, out_dir):
    converted_df = contents.normalize_encoding(
        spark, str(folder), out_dir, target="gbk", folder=True
    )
    assert_rows(
        converted_df.select("text"), [(content.decode(),) for content in FILES.values()]
    )
    written_df = read_published(spark, f"{out_dir}/files").select("charset", "content")
    assert_rows(
        written_df,
        [("gbk", "汉字 foo".encode("gbk")), ("gbk", b""), ("utf-8", "😀".encode())],
    )


def test_save_files_prevents_path_traversal(spark, out_dir):
    save_files(
        spark.sql("SELECT '../../a/b' AS path, X'00ff' AS content"), out_dir, "path"
    ).collect()
    assert Path(out_dir, "a", "b").read_bytes() == b"\0\xff"


def test_save_files_supports_viewfs_mounts(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.saved.link./mount", tmp_path.as_uri()
    )
    save_files(
        spark.sql("SELECT 'a' AS path, X'01' AS content"),
        "viewfs://saved/mount/new",
        "path",
    ).collect()
    assert (tmp_path / "new" / "a").read_bytes() == b"\1"


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    (tmp_path / "a").write_bytes(b"old")
    with pytest.raises(OSError), Folder(f"file:{tmp_path}").create("/a") as file:
        file.write(b"half")
        raise OSError("Simulated stop")
    assert [file.read_bytes() for file in tmp_path.iterdir()] == [b"old"]


def test_overwrite_replaces_existing_lines_and_append_preserves_them(spark, out_dir):
    for write, line in (
        (append_lines, "old"),
        (overwrite_lines, "new"),
        (append_lines, "more"),
    ):
        write(spark.sql("SELECT ? AS line", [line]), out_dir, "gzip")
    assert_rows(read_lines(spark, out_dir), [("new",), ("more",)])


def test_rerun_reports_superseded_text_directory(spark, tmp_path, out_dir):
    for text in ("old", "new"):
        corpus = Tables(tmp_path / text)
        corpus.add("documents", [(1, text)])
        corpus.add("conversations", [])
        contents.append_text_dataset(spark, corpus.path, out_dir)
    dirs_by_text = {
        file.read_text(): str(file.parent) for file in Path(out_dir).rglob("*.txt")
    }
    assert (
        read_latest_report(spark, out_dir)["superseded"]
        == [dirs_by_text["old\n"]]
        != [dirs_by_text["new\n"]]
    )


def test_quarantines_invalid_manifests(spark, tables, out_dir):
    manifests = [
        b'{"name":"a","version":"1.0.0"}',
        b'{"name":"a","version":"v1"}',
        b'{"name":"\xff","version":"1.0.0"}',
    ]
    tables.add(
        "stored_files",
        [
            (key, at(0), "/package.json", None, content)
            for key, content in enumerate(manifests)
        ],
    )
    packages.resolve_dependency_versions(spark, tables.path, out_dir)
    rejected_df = quarantined(read_published(spark, f"{out_dir}/releases"))
    assert_rows(
        rejected_df.select("file_id", "reason"),
        [(1, "invalid_version"), (2, "unreadable")],
    )


def test_export_splits_rows_across_sheets_and_writes_valid_workbooks(
    spark, hostile_dir, out_dir
):
    expected = list(model.write_workbooks(hostile_dir))
    assert_rows(
        workbooks.write_workbooks(spark, hostile_dir, out_dir, sheet_rows=40), expected
    )
    assert sum(
        row.row_count for row in read_published(spark, f"{out_dir}/manifest").collect()
    ) == len(expected)

    export_dir = read_latest_report(spark, out_dir)["folder"]
    archive = zipfile.ZipFile(f"{export_dir}/orders-20220103.xlsx")
    # Streaming ZIP readers cannot find the end of an uncompressed member whose size is written after its data.
    assert {member.compress_type for member in archive.infolist()} == {
        zipfile.ZIP_DEFLATED
    }
    parts = {
        name: minidom.parseString(archive.read(name)) for name in archive.namelist()
    }
    sheet_names = [
        sheet.getAttribute("name")
        for sheet in parts["xl/workbook.xml"].getElementsByTagName("sheet")
    ]
    widths = [
        column.getAttribute("width")
        for column in parts["xl/worksheets/sheet2.xml"].getElementsByTagName("col")
    ]
    assert sheet_names[:2] == ["orders", "orders (2)"] and widths == [
        "20",
        "30",
        "30",
        "50",
    ]

    cells_df = workbooks.read_workbooks(spark, export_dir, folder=True)
    headers_df = cells_df.where("row_no = 1").select("col_no", "text_value").distinct()
    assert_rows(headers_df, enumerate(["ID", "姓名", "日期", "金额"], 1))
    assert_rows(
        cells_df.where("row_no > 1 AND col_no = 2").select("text_value"),
        [row[3:4] for row in expected if row[3] is not None],
    )
    assert_rows(
        cells_df.where("cell_type = 'date'").select("date_value"),
        [row[4:5] for row in expected],
    )


def test_current_export_excludes_workbooks_from_previous_runs(spark, tmp_path, out_dir):
    for day in (1, 2):
        shop = Tables(tmp_path / f"day{day}")
        shop.add("shop_customers", [])
        shop.add("shop_orders", [(1, 1, date(2022, 1, day), 5)])
        workbooks.write_workbooks(spark, shop.path, out_dir)
    report = read_latest_report(spark, out_dir)
    names = [
        [file.name for file in Path(root).glob("*.xlsx")]
        for root in (report["folder"], *report["superseded"])
    ]
    assert names == [["orders-20220102.xlsx"], ["orders-20220101.xlsx"]]


def workbook(cells: str, properties: str = "") -> bytes:
    """Build a workbook with one row of cells, using namespace prefixes and nonstandard part names."""
    ns = 'xmlns:x="urn:main" xmlns:r="urn:links"'
    formats = '<x:numFmt numFmtId="164" formatCode="yyyy年m月"/>'
    formats += '<x:numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/>'
    styles = "".join(
        f'<x:xf numFmtId="{format_id}"/>' for format_id in (0, 22, 164, 165)
    )
    relationships = "".join(
        f'<R Id="{kind[:2]}" Type="urn:links/{kind}" Target="/{kind}.xml"/>'
        for kind in ("worksheet", "styles")
    )
    parts = {
        "_rels/.rels": '<Rs><R Id="a" Type="urn:links/officeDocument" Target="b/book.xml"/></Rs>',
        "b/_rels/book.xml.rels": f"<Rs>{relationships}</Rs>",
        "b/book.xml": f'<x:workbook {ns}>{properties}<x:sheets><x:sheet name="S" r:id="wo"/></x:sheets></x:workbook>',
        "styles.xml": f"<x:styleSheet {ns}><x:numFmts>{formats}</x:numFmts>"
        f"<x:cellXfs>{styles}</x:cellXfs></x:styleSheet>",
        "worksheet.xml": f'<worksheet xmlns="urn:main"><sheetData>'
        f'<row>{cells}</row><row r="9"/></sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def test_parses_all_cell_types_and_quarantines_unreadable_workbooks(
    spark, tables, out_dir
):
    cases = {
        '<c s="1"><v>44562.99</v></c>': ("date", None, None, date(2022, 1, 1)),
        '<c s="2"><v>1</v></c>': ("date", None, None, date(1900, 1, 1)),
        '<c t="d"><v>2022-02-03T04:05:06</v></c>': (
            "date",
            None,
            None,
            date(2022, 2, 3),
        ),
        '<c s="3"><v>1E3</v></c>': ("number", None, 1000.0, None),
        '<c s="1"><v>1E300</v></c>': ("number", None, 1e300, None),
        '<c t="b"><v>1</v></c>': ("boolean", None, 1.0, None),
        '<c t="e"><v>#DIV/0!</v></c>': ("text", "#DIV/0!", None, None),
        '<c t="str"><f>A1</f><v> 7 </v></c>': ("text", " 7 ", None, None),
        '<c t="inlineStr"><is><r><t>a_x000D_</t></r><r><t>b</t></r></is></c>': (
            "text",
            "a\rb",
            None,
            None,
        ),
        '<c t="inlineStr"><is><t>岚</t><rPh><t>lan</t></rPh></is></c>': (
            "text",
            "岚",
            None,
            None,
        ),
    }
    xlsx_files = [
        workbook("".join(cases) + "<c><f>1+1</f></c>"),
        workbook('<c r="AB1" s="1"><v>0</v></c>', '<x:workbookPr date1904="1"/>'),
        workbook('<c><v>1</v></c></row><row><c t="s"><v>5</v></c>'),
        workbook("")[:-30],
        b"",
    ]
    tables.add(
        "stored_files",
        [
            (key, at(0), "/a.XLSX", None, content)
            for key, content in enumerate(xlsx_files)
        ],
    )
    expected = [
        (0, 1, 1, col_no, "S", *parsed_cell)
        for col_no, parsed_cell in enumerate(cases.values(), 1)
    ]
    expected.append((1, 1, 1, 28, "S", "date", None, None, date(1904, 1, 1)))
    assert_rows(workbooks.read_workbooks(spark, tables.path, out_dir), expected)
    assert_rows(
        quarantined(read_published(spark, f"{out_dir}/cells")).select("file_id"),
        [(2,), (3,), (4,)],
    )


def test_import_maps_columns_by_header_without_type_coercion(spark, tables, out_dir):
    def make_text_cells(*values: str) -> str:
        return "".join(f'<c t="str"><v>{value}</v></c>' for value in values)

    rows = {
        make_text_cells("138", "x", " 岚 ")
        + f'<c><v>{2**63 - 1}</v></c><c s="1"><v>44562</v></c>': (
            2**63 - 1,
            " 岚 ",
            date(2022, 1, 1),
            "138",
            "ok",
        ),
        "<c><v>138</v></c><c/><c/><c><v>1E3</v></c>": (
            1000,
            None,
            None,
            None,
            "mistyped",
        ),
        '<c r="D4"><v>1.5</v></c>': (None, None, None, None, "mistyped"),
        f'<c r="D5"><v>{2**63}</v></c>': (None, None, None, None, "mistyped"),
        '<c r="D6" s="1"><v>7</v></c>': (None, None, None, None, "mistyped"),
        '<c r="C7" t="e"><v>#N/A</v></c>': (None, "#N/A", None, None, "incomplete"),
    }
    header = make_text_cells("手机号", "other", "姓名", "ID", "出生日期", "ID")
    unmapped_row = '<c r="F8"><v>9</v></c>'
    xlsx_files = [
        workbook("</row><row>".join([header, *rows, unmapped_row])),
        workbook(make_text_cells("ID", "姓名")),
        b"no workbook",
    ]
    tables.add(
        "stored_files",
        [
            (key, at(0), "/a.xlsx", None, content)
            for key, content in enumerate(xlsx_files)
        ],
    )
    expected = [
        (0, 1, row_no, *record) for row_no, record in enumerate(rows.values(), 2)
    ]
    assert_rows(
        workbooks.import_workbook_records(spark, tables.path, out_dir), expected
    )
    skipped = [
        (1, 1, ("出生日期", "手机号"), "missing_headers"),
        (2, None, None, "unreadable"),
    ]
    assert_rows(read_published(spark, f"{out_dir}/skipped"), skipped)

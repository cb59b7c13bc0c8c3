"""Reference implementations of the file, workbook and package jobs, using the standard library."""

import hashlib
import io
import operator
import posixpath
import re
import zipfile
import zlib
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from xml.dom import minidom

from tests.models.documents import parse_json, typed
from tests.support import read_distinct_sorted_rows


def normalize_path(path: str) -> str:
    return posixpath.normpath("/" + path.lstrip("/"))


def md5(content: bytes) -> str:
    return hashlib.md5(content).hexdigest()


def gunzip(data: bytes) -> bytes | None:
    decompressor = zlib.decompressobj(31)
    try:
        first_member = decompressor.decompress(data)
    except zlib.error:
        return None
    rest = gunzip(decompressor.unused_data) if decompressor.unused_data else b""
    return first_member + rest if decompressor.eof and rest is not None else None


def decoded(content: bytes | None, charset: str = "utf-8") -> str | None:
    try:
        return None if content is None else content.decode(charset)
    except UnicodeError:
        return None


def current_files(data_dir, before=datetime.max) -> dict[str, dict]:
    latest = {
        normalize_path(row["file_path"]): row
        for row in read_distinct_sorted_rows(data_dir, "stored_files")
        if row["modified_at"] < before
    }
    return {path: row for path, row in latest.items() if row["content"] is not None}


def _files(data_dir, *endings):
    rows = (
        row
        for row in read_distinct_sorted_rows(data_dir, "stored_files")
        if row["content"] is not None
    )
    return [row for row in rows if row["file_path"].lower().endswith(endings or "")]


def file_inventory(data_dir):
    files_by_entry = defaultdict(list)
    for path, row in current_files(data_dir).items():
        entry = (path, "file")
        while entry != ("/", "file"):
            files_by_entry[entry].append(row)
            if entry[0] == "/":
                break
            entry = (posixpath.dirname(entry[0]), "directory")
    for entry, rows in files_by_entry.items():
        yield *entry, len(rows), sum(len(row["content"]) for row in rows), max(
            row["modified_at"] for row in rows
        )


def dedupe_paths(data_dir):
    writes_by_path = defaultdict(list)
    for row in read_distinct_sorted_rows(data_dir, "stored_files"):
        writes_by_path[normalize_path(row["file_path"])].append(row)
    for path, rows in writes_by_path.items():
        name = posixpath.basename(path)
        extension = name[name.rfind(".") :] if name.rfind(".") > 0 else ""
        variant_count = len({row["file_path"] for row in rows})
        yield path, rows[-1]["file_id"], rows[-1]["content"] is None, len(
            rows
        ), variant_count, extension


def watch_files(data_dir):
    content_by_path = {}
    for row in read_distinct_sorted_rows(data_dir, "stored_files"):
        path = normalize_path(row["file_path"])
        new = row["content"]
        old, content_by_path[path] = content_by_path.get(path), new
        if (old, new) != (None, None):
            event = (
                "created"
                if old is None
                else (
                    "deleted" if new is None else "touched" if old == new else "changed"
                )
            )
            yield row["file_id"], path, event, row["modified_at"]


def file_tree_diff(data_dir):
    old = current_files(data_dir, datetime(2022, 1, 16))
    new = current_files(data_dir)
    yield from ((path, "created") for path in new.keys() - old.keys())
    yield from ((path, "deleted") for path in old.keys() - new.keys())
    yield from (
        (path, "changed")
        for path in old.keys() & new.keys()
        if old[path]["content"] != new[path]["content"]
    )


def file_checksums(data_dir):
    files = _files(data_dir)
    content_counts = Counter(row["content"] for row in files)
    for row in files:
        digests = (
            hashlib.new(algorithm, row["content"]).hexdigest()
            for algorithm in ("md5", "sha1", "sha256")
        )
        yield row["file_id"], *digests, zlib.crc32(row["content"]), content_counts[
            row["content"]
        ]


def gzip_files(data_dir):
    for row in _files(data_dir, ".txt", ".log"):
        content = row["content"]
        yield row["file_id"], row["file_path"] + ".gz", len(content), md5(content), len(
            zlib.compress(content, 6, 31)
        )


def gunzip_files(data_dir):
    for row in _files(data_dir, ".gz"):
        decompressed = gunzip(row["content"])
        yield row["file_id"], row["file_path"][:-3], *(
            (False, None, None)
            if decompressed is None
            else (True, len(decompressed), md5(decompressed))
        )


def normalize_encoding(data_dir):
    for row in _files(data_dir, ".txt", ".md"):
        charset = "utf8" if row["charset"] is None else row["charset"].lower()
        if charset not in ("utf8", "utf-8", "gbk"):
            yield row["file_id"], "unknown_charset", None, None, None, None
        elif (
            text := decoded(row["content"], "gbk" if charset == "gbk" else "utf-8-sig")
        ) is None:
            yield row["file_id"], "invalid_bytes", None, None, None, None
        else:
            gbk_content = text.encode("gbk", "ignore")
            had_bom = charset != "gbk" and row["content"].startswith(b"\xef\xbb\xbf")
            gbk_size = len(gbk_content) if gbk_content.decode("gbk") == text else None
            yield row["file_id"], None, had_bom, text, len(text.encode()), gbk_size


def _parse_request(line: str) -> tuple | None:
    quoted_pattern = r'"((?:[^"\\]|\\.)*)"'
    timestamp_pattern = r"(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:[0-5]\d [+-]\d{4})"
    pattern = rf'([^ ]+) - ([^ ]+) \[{timestamp_pattern}\] "([^ ]+) ([^ ]+) HTTP/[^ ]+" (\d\d\d|-) (\d{{1,18}}|-) {quoted_pattern} {quoted_pattern}'
    if not (match := re.fullmatch(pattern, line, re.ASCII | re.DOTALL)):
        return None
    address, user, raw_timestamp, method, url, status, size, *quoted_fields = (
        None if field == "-" else field for field in match.groups()
    )
    try:
        ts = (
            datetime.strptime(raw_timestamp, "%d/%b/%Y:%H:%M:%S %z")
            .astimezone(UTC)
            .replace(tzinfo=None)
        )
    except ValueError:
        return None
    unescaped = (text and re.sub(r"(?s)\\(.)", r"\1", text) for text in quoted_fields)
    return (
        ts,
        address,
        user,
        method,
        url,
        status and int(status),
        size and int(size),
        *unescaped,
    )


def load_access_logs(data_dir):
    for row in _files(data_dir):
        if row["file_path"].endswith((".log", ".log.gz")):
            text = decoded(
                gunzip(row["content"])
                if row["file_path"].endswith(".gz")
                else row["content"]
            )
            for line_no, line in enumerate(re.split("\r?\n", text or ""), 1):
                if line:
                    request = _parse_request(line)
                    yield row["file_id"], line_no, request is not None, *(
                        request or [None] * 9
                    )


def _cells(content: bytes):
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_elements(part, tag):
        return minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)

    def get_text(node, tag="t"):
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    shared_strings = [
        get_text(item) for item in read_elements("sharedStrings.xml", "si")
    ]
    format_ids = [
        style.getAttribute("numFmtId")
        for style in read_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    parts_by_id = {
        relationship.getAttribute("Id"): relationship.getAttribute("Target")
        for relationship in read_elements("_rels/workbook.xml.rels", "Relationship")
    }
    for sheet_no, sheet in enumerate(read_elements("workbook.xml", "sheet"), 1):
        for cell in read_elements(parts_by_id[sheet.getAttribute("r:id")], "c"):
            col_letters, row_no = re.fullmatch(
                r"(\D+)(\d+)", cell.getAttribute("r")
            ).groups()
            col_no = sum(
                (ord(letter) - 64) * 26**power
                for power, letter in enumerate(reversed(col_letters))
            )
            cell_type = cell.getAttribute("t")
            value = get_text(cell, "v")
            if cell_type in ("inlineStr", "s", "str", "e"):
                typed_value = (
                    "text",
                    (
                        shared_strings[int(value)]
                        if cell_type == "s"
                        else value or get_text(cell)
                    ),
                    None,
                    None,
                )
            elif not value:
                continue
            elif format_ids[int(cell.getAttribute("s") or 0)] == "14":
                typed_value = (
                    "date",
                    None,
                    None,
                    date(1899, 12, 30) + timedelta(float(value)),
                )
            else:
                typed_value = (
                    "boolean" if cell_type == "b" else "number",
                    None,
                    float(value),
                    None,
                )
            yield sheet_no, int(row_no), col_no, sheet.getAttribute(
                "name"
            ), *typed_value


def read_workbooks(data_dir):
    for row in _files(data_dir, ".xlsx"):
        if zipfile.is_zipfile(io.BytesIO(row["content"])):
            yield from ((row["file_id"], *cell) for cell in _cells(row["content"]))


def import_workbook_records(data_dir):
    sheets = defaultdict(lambda: defaultdict(dict))
    for file_id, sheet_no, row_no, col_no, _, cell_type, *values in read_workbooks(
        data_dir
    ):
        sheets[file_id, sheet_no][row_no][col_no] = cell_type, next(
            value for value in values if value is not None
        )
    schema = {"ID": "number", "姓名": "text", "出生日期": "date", "手机号": "text"}
    for sheet_key, rows in sheets.items():
        columns = {
            value: col_no
            for col_no, (_, value) in sorted(rows.pop(1, {}).items(), reverse=True)
        }
        for row_no, row in rows.items() if schema.keys() <= columns.keys() else ():
            cells = [row.get(columns[header]) for header in schema]
            cells_with_types = zip(cells, schema.values())
            raw_id, *other_values = (
                cell[1] if cell and cell[0] == cell_type else None
                for cell, cell_type in cells_with_types
            )
            values = [
                int(raw_id) if raw_id is not None and raw_id.is_integer() else None,
                *other_values,
            ]
            outcome = (
                "mistyped"
                if values.count(None) > cells.count(None)
                else "incomplete" if None in cells else "ok"
            )
            if any(cells):
                yield *sheet_key, row_no, *values, outcome


def write_workbooks(data_dir):
    customer_names = {
        row["id"]: row["name"]
        for row in read_distinct_sorted_rows(data_dir, "shop_customers")
    }
    row_counts = Counter()
    for order in read_distinct_sorted_rows(data_dir, "shop_orders"):
        day = order["order_date"]
        name = customer_names.get(order["customer_id"])
        row_counts[day] += 1
        yield order["id"], f"orders-{day:%Y%m%d}.xlsx", row_counts[
            day
        ], name, day, order["total_amount"]


def _iter_manifests(data_dir):
    for row in _files(data_dir):
        if row["file_path"].endswith("/package.json"):
            manifest = typed(parse_json(decoded(row["content"])), dict) or {}
            if isinstance(manifest.get("name"), str):
                yield row["file_id"], manifest["name"], manifest.get("version"), typed(
                    manifest.get("dependencies"), dict
                ) or {}


def _parse_version(text) -> tuple | None:
    """Parse a version into (major, minor, patch, beta). Beta is infinity for a stable release."""
    match = re.fullmatch(
        r"(N)\.(N)\.(N)(?:-beta\.(N))?".replace("N", "0|[1-9][0-9]*"),
        typed(text, str) or "",
    )
    return match and tuple(
        float("inf") if component is None else int(component)
        for component in match.groups()
    )


def _satisfies(version: tuple, version_range: str) -> bool:
    is_stable = version[3] == float("inf")
    if version_range in ("latest", "beta"):
        return is_stable == (version_range == "latest")
    comparators = {
        "": operator.eq,
        "<": operator.lt,
        "<=": operator.le,
        ">": operator.gt,
        ">=": operator.ge,
    }
    comparators["~"] = (
        lambda candidate, bound: candidate >= bound and candidate[:2] == bound[:2]
    )
    comparators["^"] = (
        lambda candidate, bound: candidate >= bound
        and candidate[0] == bound[0]
        and (bound[0] > 0 or candidate[1] == bound[1])
    )
    matched = False
    for alternative in version_range.split("||"):
        conditions = [
            re.match("(?s)([<>]=?|[~^]|)(.*)", text).groups()
            for text in alternative.split(" ")
            if text
        ]
        if not conditions or not all(_parse_version(bound) for _, bound in conditions):
            return False
        matched |= all(
            comparators[op](version, _parse_version(bound)) and (is_stable or not op)
            for op, bound in conditions
        )
    return matched


def resolve_dependency_versions(data_dir):
    releases = [
        release for release in _iter_manifests(data_dir) if _parse_version(release[2])
    ]
    versions_by_package = defaultdict(set)
    for _, name, version, _ in releases:
        versions_by_package[name].add(version)
    for file_id, _, _, dependencies in releases:
        for name, version_range in dependencies.items():
            if isinstance(version_range, str):
                matching_versions = [
                    version
                    for version in versions_by_package[name]
                    if _satisfies(_parse_version(version), version_range)
                ]
                yield file_id, name, version_range, max(
                    matching_versions, key=_parse_version, default=None
                )


def shortest_distances(edges: dict, sources: set) -> dict:
    distances, frontier, depth = {}, sources, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            target for node in frontier for target in edges.get(node, ())
        } - distances.keys(), depth + 1
    return distances


def transitive_dependencies(data_dir):
    graph = defaultdict(set)
    for _, name, _, dependencies in _iter_manifests(data_dir):
        graph[name] |= dependencies.keys()
    return [
        (name, dependency, depth)
        for name in graph
        for dependency, depth in shortest_distances(graph, {name}).items()
        if depth
    ]


def numbered_lines(content: bytes):
    """Yield each line's number, byte offset and content without the line terminator."""
    for line_no, match in enumerate(
        re.finditer(rb"([^\n]*?)\r?\n|([^\n]+)\Z", content), 1
    ):
        yield line_no, match.start(), match[1] or match[2] or b""


MODELS = (
    file_inventory,
    dedupe_paths,
    watch_files,
    file_tree_diff,
    file_checksums,
    gzip_files,
    gunzip_files,
    normalize_encoding,
    load_access_logs,
    read_workbooks,
    import_workbook_records,
    write_workbooks,
    resolve_dependency_versions,
    transitive_dependencies,
)

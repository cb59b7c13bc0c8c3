"""Reference implementations of the HTTP payload and URL jobs, using the standard library."""

import re
import zlib
from collections import Counter
from datetime import datetime, timedelta
from email import message_from_bytes, policy
from email.message import Message
from urllib.parse import quote, unquote_plus

from tests.models.documents import INVALID, parse_json, typed
from tests.models.files import normalize_path, current_files, decoded, gunzip, md5
from tests.support import read_distinct_sorted_rows


def _get_content_type_param(content_type: str | None, name: str) -> str | None:
    header = Message()
    header["Content-Type"] = content_type or ""
    return header.get_param(name)


def _get_media_type(request: dict) -> str | None:
    return (
        request["content_type"]
        and request["content_type"].split(";")[0].strip().lower()
    )


def _parse_query_pairs(
    query: str, pair_delimiter: str = "&", key_value_delimiter: str = "="
) -> list[tuple[str, str]]:
    params = (
        pair.partition(key_value_delimiter)
        for pair in query.split(pair_delimiter)
        if pair
    )
    return [(unquote_plus(name), unquote_plus(value)) for name, _, value in params]


def _inflate(data: bytes) -> bytes | None:
    decompressor = zlib.decompressobj()
    try:
        content = decompressor.decompress(data)
    except zlib.error:
        return None
    return content if decompressor.eof and not decompressor.unused_data else None


def _decode_body(request: dict) -> tuple:
    encoding = (
        "identity"
        if request["content_encoding"] is None
        else request["content_encoding"].lower()
    )
    decompressed = {"identity": bytes, "gzip": gunzip, "deflate": _inflate}.get(
        encoding, lambda body: None
    )(request["body"])
    if decompressed is None:
        return "encoding", None, None
    charset = _get_content_type_param(request["content_type"], "charset")
    charset = "utf8" if charset is None else charset.lower()
    if (
        charset not in ("utf8", "utf-8", "gbk")
        or (text := decoded(decompressed, charset)) is None
    ):
        return "charset", None, None
    match _get_media_type(request):
        case "text/plain":
            return None, text, text
        case "application/x-www-form-urlencoded":
            return (
                None,
                text,
                next(
                    (
                        value
                        for name, value in _parse_query_pairs(text)
                        if name == "nick"
                    ),
                    None,
                ),
            )
        case "application/json" if (value := parse_json(text)) is not INVALID:
            return None, text, typed((typed(value, dict) or {}).get("nick"), str)
        case "application/json":
            return "syntax", None, None
    return "type", None, None


def decode_request_bodies(data_dir):
    for request in read_distinct_sorted_rows(data_dir, "http_requests"):
        if (
            request["body"] is not None
            and _get_media_type(request) != "multipart/form-data"
        ):
            yield request["request_id"], _get_media_type(request), *_decode_body(
                request
            )


def _parse_upload(request: dict) -> tuple:
    boundary = _get_content_type_param(request["content_type"], "boundary")
    body = request["body"] or b""
    has_closing_boundary = f"\r\n--{boundary}--".encode() in b"\r\n" + body
    if (
        _get_media_type(request) != "multipart/form-data"
        or not boundary
        or not has_closing_boundary
    ):
        return "malformed", *[None] * 5
    form = message_from_bytes(
        f"Content-Type: {request['content_type']}\r\n\r\n".encode() + body,
        policy=policy.HTTP,
    )
    for part in form.iter_parts():
        if (
            part.get_param("name", header="Content-Disposition") == "logo"
            and part.get_filename() is not None
        ):
            content = part.get_payload(decode=True)
            epoch_ms = (request["ts"] - datetime(1970, 1, 1)) // timedelta(
                milliseconds=1
            )
            mime_type = str(part.get("Content-Type", "text/plain"))
            return (
                None,
                part.get_filename(),
                mime_type,
                len(content),
                md5(content),
                f"upload/logo-{epoch_ms}",
            )
    return "no_file", *[None] * 5


def store_uploads(data_dir):
    for request in read_distinct_sorted_rows(data_dir, "http_requests"):
        if (request["http_method"], request["url"]) == ("POST", "/upload"):
            yield request["request_id"], *_parse_upload(request)


def query_param_table(data_dir):
    for request in read_distinct_sorted_rows(data_dir, "http_requests"):
        query = "" if "??" in request["url"] else request["url"].partition("?")[2]
        for position, param in enumerate(_parse_query_pairs(query), 1):
            for sub_position, pair in enumerate(
                [
                    param,
                    *(
                        _parse_query_pairs(param[1], "|", "-")
                        if param[0] == "extra"
                        else []
                    ),
                ]
            ):
                encoded = ("-" if sub_position else "=").join(
                    quote(text, safe="!*'()") for text in pair
                )
                yield request["request_id"], position, sub_position, *pair, encoded


def bundle_assets(data_dir):
    files = current_files(data_dir)
    url_counts = Counter(
        request["url"]
        for request in read_distinct_sorted_rows(data_dir, "http_requests")
        if request["url"].startswith("/static/")
    )
    for url, request_count in url_counts.items():
        base, names = url.split("??")[:2] if "??" in url else ("/", url)
        paths = [normalize_path(f"{base}/{name}") for name in names.split(",")]
        if all(path in files for path in paths):
            content = b"".join(files[path]["content"] for path in paths)
            mime_type = {"css": "text/css", "js": "application/javascript"}.get(
                paths[0].rpartition(".")[2], "text/plain"
            )
            yield url, request_count, 200, mime_type, len(content), md5(content)
        else:
            yield url, request_count, 404, None, None, None


def url_dimensions(data_dir):
    referer_counts = Counter(
        request["referer"]
        for request in read_distinct_sorted_rows(data_dir, "http_requests")
        if request["referer"] is not None
    )
    for referer, request_count in referer_counts.items():
        scheme, authority, path, query, fragment = re.match(
            r"(?s)([^:/?#]+:)?(?://([^/?#]*))?([^?#]*)(\?[^#]*)?(#.*)?", referer
        ).groups()
        protocol, auth, host, hostname, port, normalized_authority = (
            scheme and scheme.lower(),
            None,
            None,
            None,
            None,
            None,
        )
        if authority is not None:
            userinfo, at_sign, host = authority.rpartition("@")
            auth, host, path = userinfo if at_sign else None, host.lower(), path or "/"
            hostname, port = re.fullmatch("(?s)(.*?)(?::([0-9]+))?", host).groups()
            normalized_authority = f"//{userinfo}{at_sign}{host}"
        href = "".join(
            component or ""
            for component in (protocol, normalized_authority, path, query, fragment)
        )
        yield referer, protocol, auth, host, hostname, port, path or None, query, fragment, href, request_count


MODELS = (
    decode_request_bodies,
    store_uploads,
    query_param_table,
    bundle_assets,
    url_dimensions,
)

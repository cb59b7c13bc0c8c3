"""URLs (RFC 3986), query strings and form data.

Spark's `parse_url` and `url_decode` reject the malformed input found in real logs. These functions accept any string.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from backhaul.functions.paths import resolve_parent_segments
from backhaul.functions.reuse import let

# The regex from RFC 3986, appendix B, with each component keeping its delimiter.
_URL_PATTERN = r"(?s)\A([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
_COMPONENTS = ("scheme", "authority", "path", "query", "fragment")

# Replacements that convert Spark's built-in form encoding to URI component encoding.
_COMPONENT_ESCAPES = {
    "+": "%20",
    "%21": "!",
    "%27": "'",
    "%28": "(",
    "%29": ")",
    "%7E": "~",
}


def _null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def url_path(url: Column) -> Column:
    """Strip the query string from a request target."""
    return F.substring_index(url, "?", 1)


def split_url(url: Column) -> Column:
    """Split a URL losslessly into a struct of five components. Each keeps its delimiter and is empty if absent."""
    return F.struct(
        *(
            F.regexp_extract(url, _URL_PATTERN, group).alias(name)
            for group, name in enumerate(_COMPONENTS, 1)
        )
    )


def extract_url_fields(parts: Column) -> dict[str, Column]:
    """Return the standard URL fields (null if absent) of a `split_url` struct, plus the rebuilt URL as `href`."""
    authority = F.when(parts["authority"] != "", F.substr(parts["authority"], F.lit(3)))
    auth = F.when(authority.contains("@"), F.regexp_extract(authority, "(?s)(.*)@", 1))
    host = F.lower(F.substring_index(authority, "@", -1))
    protocol = _null_if_empty(F.lower(parts["scheme"]))
    pathname = F.coalesce(
        _null_if_empty(parts["path"]), F.when(authority.isNotNull(), "/")
    )
    origin = F.concat(
        F.lit("//"), F.coalesce(F.concat(auth, F.lit("@")), F.lit("")), host
    )
    return {
        "protocol": protocol,
        "auth": auth,
        "host": host,
        "hostname": F.regexp_replace(host, r":[0-9]+\z", ""),
        "port": _null_if_empty(F.regexp_extract(host, r":([0-9]+)\z", 1)),
        "pathname": pathname,
        "search": _null_if_empty(parts["query"]),
        "fragment": _null_if_empty(parts["fragment"]),
        "href": F.concat_ws(
            "", protocol, origin, pathname, parts["query"], parts["fragment"]
        ),
    }


def _remove_dot_segments(path: Column) -> Column:
    # A path that ends in a dot segment refers to a directory, so it keeps a trailing slash.
    terminated_path = F.regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/")
    segments = F.array_remove(
        F.split(F.regexp_replace(terminated_path, r"\A/", ""), "/"), "."
    )
    normalized = F.concat(
        F.regexp_extract(path, r"\A/?", 0),
        F.array_join(resolve_parent_segments(segments), "/"),
    )
    return F.when(path.rlike(r"(?<![^/])\.\.?(?![^/])"), normalized).otherwise(path)


def _resolve_components(both: Column) -> Column:
    base, link = both["base"], both["link"]
    overrides_host = (link["scheme"] != "") | (link["authority"] != "")
    inherits_path = ~overrides_host & (link["path"] == "")
    base_dir = F.when((base["authority"] != "") & (base["path"] == ""), "/").otherwise(
        F.regexp_extract(base["path"], r"(?s)\A.*/", 0)
    )
    merged = F.when(
        overrides_host | link["path"].startswith("/"), link["path"]
    ).otherwise(F.concat(base_dir, link["path"]))
    resolved = F.concat(
        F.when(link["scheme"] != "", link["scheme"]).otherwise(base["scheme"]),
        F.when(overrides_host, link["authority"]).otherwise(base["authority"]),
        F.when(inherits_path, base["path"]).otherwise(
            let(merged, _remove_dot_segments)
        ),
        F.when(inherits_path & (link["query"] == ""), base["query"]).otherwise(
            link["query"]
        ),
        link["fragment"],
    )
    return F.when(
        link["authority"].contains("[") == link["authority"].contains("]"), resolved
    )


def resolve(base: Column, link: Column) -> Column:
    """Trim whitespace from `link` and resolve it against `base`. Return null if its host has an unbalanced bracket."""
    trimmed = F.btrim(link, F.lit(" \t\n\f\r"))
    return let(
        F.struct(split_url(base).alias("base"), split_url(trimmed).alias("link")),
        _resolve_components,
    )


def strip_fragment(url: Column) -> Column:
    return F.substring_index(url, "#", 1)


def form_decode(text: Column) -> Column:
    """Decode '+' and %XX. Malformed escapes are preserved, and each invalid UTF-8 sequence becomes U+FFFD."""
    escaped = F.regexp_replace(text, r"%(?!\p{XDigit}{2})", "%25")
    # Java replaces an encoded surrogate as a whole, whereas the Unicode standard replaces each of its bytes.
    decoded = F.url_decode(F.regexp_replace(escaped, "(?i)%ED(?=%[AB])", "%FF"))
    return F.when(text.contains("%"), decoded).otherwise(
        F.replace(text, F.lit("+"), F.lit(" "))
    )


def percent_encode(text: Column) -> Column:
    """Escape everything except ASCII letters, digits and -_.!~*'()."""
    encoded = F.url_encode(text)
    for form_escape, replacement in _COMPONENT_ESCAPES.items():
        encoded = F.replace(encoded, F.lit(form_escape), F.lit(replacement))
    return encoded


def parse_query(text: Column, pair_sep: str = "&", key_value_sep: str = "=") -> Column:
    """Parse a query string into an array of decoded `(name, value)` structs, preserving order and duplicates."""

    def parse_pair(pair: Column) -> Column:
        name = F.substring_index(pair, key_value_sep, 1)
        value = F.substr(pair, F.length(name) + len(key_value_sep) + 1)
        return F.struct(
            form_decode(name).alias("name"), form_decode(value).alias("value")
        )

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{pair_sep}\E"), ""), parse_pair
    )

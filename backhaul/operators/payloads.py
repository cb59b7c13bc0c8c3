"""Decode HTTP request bodies, file uploads and query strings. Invalid rows are flagged in an `error` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backhaul.functions import codecs, json_values, mime, urls
from backhaul.functions.labels import first_matching_label
from backhaul.functions.reuse import with_computed
from backhaul.functions.text import ascii_lower
from backhaul.functions.times import epoch_millis

TEXT_MEDIA_TYPE = "text/plain"
JSON = "application/json"
FORM_MEDIA_TYPE = "application/x-www-form-urlencoded"
MULTIPART_MEDIA_TYPE = "multipart/form-data"


def decode_bodies(requests_df: DataFrame, field: str) -> DataFrame:
    """Add `media_type`, `body_text` and the body's value for `field`, or set `error` to the first stage that fails.

    The stages are 'encoding', 'charset', 'type' and 'syntax'. For plain text, the value is the whole text. A valid
    body whose decompressed size exceeds Spark's limit for a single value gets the error 'too_large'.
    """
    body = F.col("body")
    text = F.col("_text")
    media_type = F.col("media_type")
    encoding = ascii_lower(F.coalesce("content_encoding", F.lit("identity")))
    decompressed = F.when(encoding == "identity", body).otherwise(
        F.col("_unpacked.content")
    )
    charset = codecs.normalize_charset(
        mime.get_header_parameter(F.col("content_type"), "charset")
    )
    decoded_df = (
        with_computed(requests_df, "_charset", charset)
        .withColumn("_unpacked", codecs.decompress(body, encoding))
        .withColumns(
            {
                "media_type": mime.media_type(F.col("content_type")),
                "_plain": decompressed,
            }
        )
        .withColumn("_text", codecs.decode(F.col("_plain"), F.col("_charset")))
    )
    decoded_df = json_values.with_parsed_json(
        decoded_df, "_json", F.when(media_type == JSON, text)
    )
    error = first_matching_label(
        {
            "too_large": F.col("_unpacked.too_large"),
            "encoding": F.col("_plain").isNull(),
            "charset": text.isNull(),
            "type": ~media_type.isin(TEXT_MEDIA_TYPE, JSON, FORM_MEDIA_TYPE).eqNullSafe(
                True
            ),
            "syntax": (media_type == JSON) & F.col("_json").isNull(),
        }
    )
    form_value = F.get(
        F.filter(urls.parse_query(text), lambda pair: pair["name"] == field), 0
    )["value"]
    json_value = json_values.get_string_field(F.col("_json"), field)
    value = F.when(media_type == JSON, json_value).when(
        media_type == FORM_MEDIA_TYPE, form_value
    )
    is_valid = F.col("error").isNull()
    return decoded_df.withColumn("error", error).select(
        *requests_df.columns,
        "media_type",
        "error",
        F.when(is_valid, text).alias("body_text"),
        F.when(is_valid, value.otherwise(text)).alias(field),
    )


def extract_uploaded_files(
    requests_df: DataFrame, field: str, upload_dir: str
) -> DataFrame:
    """Extract each request's first file in the form field `field`, or set `error` to 'malformed' or 'no_file'.

    `stored_path` is built from `upload_dir`, `field` and the request timestamp, never from client-supplied input.
    """
    content_type = F.col("content_type")
    boundary = F.when(
        mime.media_type(content_type) == MULTIPART_MEDIA_TYPE,
        mime.get_header_parameter(content_type, "boundary"),
    )
    forms_df = with_computed(requests_df, "boundary", boundary)
    forms_df = with_computed(
        forms_df,
        "sections",
        F.when(
            F.col("boundary") != "", mime.sections(F.col("body"), F.col("boundary"))
        ),
    )

    def get_disposition_parameter(section: Column, name: str) -> Column:
        return mime.get_header_parameter(
            mime.get_section_header(section, "Content-Disposition"), name
        )

    def decode_utf8_header(header: Column) -> Column:
        return F.make_valid_utf8(codecs.encode_latin1(header).cast("string"))

    def is_matching_file(section: Column) -> Column:
        return (
            get_disposition_parameter(section, "name") == field
        ) & get_disposition_parameter(section, "filename").isNotNull()

    file = F.col("file")
    declared_type = F.coalesce(
        decode_utf8_header(mime.get_section_header(file, "Content-Type")),
        F.lit(TEXT_MEDIA_TYPE),
    )
    stored_path = F.concat(
        F.lit(f"{upload_dir}/{field}-"), epoch_millis(F.col("ts")).cast("string")
    )
    return with_computed(
        forms_df, "file", F.get(F.filter("sections", is_matching_file), 0)
    ).select(
        "request_id",
        first_matching_label(
            {"malformed": F.col("sections").isNull(), "no_file": file.isNull()}
        ).alias("error"),
        decode_utf8_header(get_disposition_parameter(file, "filename")).alias(
            "original_name"
        ),
        F.when(file.isNotNull(), declared_type).alias("mime_type"),
        codecs.encode_latin1(file["content"]).alias("content"),
        F.when(file.isNotNull(), stored_path).alias("stored_path"),
    )


def parse_query_parameters(
    requests_df: DataFrame,
    nested_param: str,
    pair_delimiter: str,
    key_value_delimiter: str,
) -> DataFrame:
    """Return one row per parameter in each request's `query`, in both decoded and re-encoded form.

    The value of `nested_param` is parsed as a nested query string using the given delimiters. Its parameters
    follow the parent parameter, numbered from 1 in `sub_position`.
    """
    outer_params_df = requests_df.select(
        "request_id",
        F.posexplode(urls.parse_query(F.col("query"))).alias("index", "outer"),
    )
    nested_pairs = F.when(
        F.col("outer.name") == nested_param,
        urls.parse_query(F.col("outer.value"), pair_delimiter, key_value_delimiter),
    )
    params_df = outer_params_df.select(
        "request_id",
        (F.col("index") + 1).alias("position"),
        F.posexplode(
            F.concat(F.array("outer"), nested_pairs.otherwise(F.array()))
        ).alias("sub_position", "pair"),
    )
    name = F.col("pair.name")
    value = F.col("pair.value")
    delimiter = F.when(F.col("sub_position") == 0, "=").otherwise(key_value_delimiter)
    return params_df.select(
        "request_id",
        "position",
        "sub_position",
        name.alias("param_name"),
        value.alias("param_value"),
        F.concat(
            urls.percent_encode(name), delimiter, urls.percent_encode(value)
        ).alias("encoded"),
    )

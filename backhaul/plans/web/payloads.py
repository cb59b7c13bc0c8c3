"""Process request bodies, uploads, query strings and asset bundles. Duplicate requests are counted once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions import mime
from backhaul.operators import payloads
from backhaul.operators.bundles import build_bundles
from backhaul.operators.file_trees import summarize_content
from backhaul.operators.joins import get_latest_per_key
from backhaul.plans import job
from backhaul.scratch import checkpoint, resolve_output_folder
from backhaul.sources import folders
from backhaul.sources.files import save_files
from backhaul.sources.outputs import publish, publish_with_quarantine, write_report
from backhaul.sources.tables import read_table, repartition_if_small


@job
def decode_request_bodies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    field: str = "nick",
) -> DataFrame:
    """Decode text, JSON and form request bodies and extract `field` from each.

    Returns one row per request with a non-multipart body. Invalid bodies are quarantined with their raw bytes and the
    stage that failed: 'encoding', 'charset', 'type' or 'syntax'.
    """
    raw_cols = ["content_type", "content_encoding", "body"]
    requests = (
        read_table(spark, data_dir, "http_requests")
        .select("request_id", *raw_cols)
        .where("body IS NOT NULL")
    )
    requests = requests.where(
        ~mime.media_type(F.col("content_type")).eqNullSafe(
            payloads.MULTIPART_MEDIA_TYPE
        )
    ).distinct()
    decoded = payloads.decode_bodies(repartition_if_small(requests), field)
    decoded = decoded.withColumn(
        "body", F.when(F.col("error").isNotNull(), F.col("body"))
    )
    return publish_with_quarantine(
        decoded, f"{resolve_output_folder(spark, out_dir)}/bodies", "error"
    ).drop(*raw_cols, "verdict")


@job
def store_uploads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    field: str = "logo",
) -> DataFrame:
    """Extract uploaded files and save them to the `upload` folder.

    Returns one row per upload request, with the file's name, type, size, digest and path, or the error 'malformed' or
    'no_file'. Uploads in the same millisecond share a path, and only the last one is saved.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    requests = read_table(spark, data_dir, "http_requests").where(
        "http_method = 'POST' AND url = '/upload'"
    )
    requests = repartition_if_small(
        requests.select("request_id", "ts", "content_type", "body").distinct()
    )
    uploads = checkpoint(payloads.extract_uploaded_files(requests, field, "upload"))

    folders.make_folder(spark, f"{out_dir}/upload")
    latest_uploads = get_latest_per_key(
        uploads.where("error IS NULL"), ["stored_path"], "request_id"
    )
    saved_count = save_files(
        latest_uploads.select("stored_path", "content"), out_dir, "stored_path"
    ).count()
    manifest = uploads.select(
        "request_id",
        "error",
        "original_name",
        "mime_type",
        *summarize_content(),
        "stored_path",
    )
    manifest = publish(manifest, f"{out_dir}/uploads")
    write_report(spark, out_dir, saved=saved_count)
    return manifest


@job
def query_param_table(
    spark: SparkSession,
    data_dir: str,
    *,
    nested: str = "extra",
    between: str = "|",
    equals: str = "-",
) -> DataFrame:
    """Parse the requests' query strings into one row per parameter.

    Names and values are URL-decoded, and `encoded` holds their canonical encoding. The parameter named by `nested`
    contains sub-parameters with their own delimiters, which are listed after it in `sub_position` order.
    """
    url = F.col("url")
    requests = read_table(spark, data_dir, "http_requests").where(
        url.contains("?") & ~url.contains("??")
    )
    queries = requests.select(
        "request_id", F.substr(url, F.instr(url, "?") + 1).alias("query")
    ).distinct()
    return payloads.parse_query_parameters(
        repartition_if_small(queries), nested, between, equals
    )


@job
def bundle_assets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    prefix: str = "/static/",
) -> DataFrame:
    """Prebuild the script and stylesheet bundles that clients request as `base??a.js,b.js`.

    Returns one row per distinct URL; the published table also stores the bundle's content. If any file in a bundle is
    missing, its status is 404 and it has no content.
    """
    requests = read_table(spark, data_dir, "http_requests").where(
        F.col("url").startswith(prefix)
    )
    request_counts = requests.groupBy("url").agg(
        F.count_distinct("request_id").alias("requests")
    )
    bundles = build_bundles(request_counts, read_table(spark, data_dir, "stored_files"))
    published = publish(bundles, f"{resolve_output_folder(spark, out_dir)}/bundles")
    return published.select(
        "url", "requests", "status", "mime_type", *summarize_content()
    )

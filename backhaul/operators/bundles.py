"""Build the asset bundles requested by URLs of the form `base??a.js,b.js`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backhaul.functions import paths
from backhaul.operators.file_trees import get_current_files, with_normalized_paths
from backhaul.operators.joins import skew_safe_join
from backhaul.operators.sieve import BloomFilter
from backhaul.scratch import checkpoint

BUNDLE_MEDIA_TYPES = {
    extension: paths.MEDIA_TYPES[extension] for extension in (".css", ".js")
}


def build_bundles(requests: DataFrame, writes: DataFrame) -> DataFrame:
    """Add `status`, `mime_type` and the concatenated `content` to distinct rows with a `url`.

    `writes` is the file store's write log. If any requested file is missing, the status is 404 and the content is
    null. A bundle's size depends only on the files its URL lists, not on the size of the tables.
    """
    url = F.col("url")
    is_bundle_url = url.contains("??")
    base_path = F.when(
        is_bundle_url, F.split_part(url, F.lit("??"), F.lit(1))
    ).otherwise("/")
    file_names = F.when(
        is_bundle_url, F.split_part(url, F.lit("??"), F.lit(2))
    ).otherwise(url)
    requested_files = requests.select(
        "*", F.posexplode(F.split(file_names, ",")).alias("index", "name")
    )
    requested_files = requested_files.withColumn(
        "file_path", paths.join(base_path, F.col("name"))
    )

    # Resolve paths to file ids first, so that only the contents of complete bundles are shuffled.
    file_versions = with_normalized_paths(writes).withColumn(
        "written_by", F.when(F.col("content").isNotNull(), F.col("file_id"))
    )
    resolved = skew_safe_join(
        requested_files,
        get_current_files(file_versions, "written_by"),
        "file_path",
        "left",
    )
    all_files_exist = F.every(F.col("written_by").isNotNull()).over(
        Window.partitionBy("url")
    )
    resolved = checkpoint(
        resolved.withColumn("whole", all_files_exist).withColumn(
            "file_id", F.expr("if(whole, written_by, NULL)")
        )
    )
    contents = BloomFilter(resolved.select("file_id")).passed(
        writes.select("file_id", "content")
    )

    sorted_parts = F.sort_array(
        F.collect_list(F.struct("index", "file_path", "content"))
    ).alias("pieces")
    bundles = (
        skew_safe_join(resolved, contents, "file_id", "left")
        .groupBy(*requests.columns, "whole")
        .agg(sorted_parts)
    )
    is_complete = F.col("whole")
    first_path = F.col("pieces")[0]["file_path"]
    # Casting between binary and string preserves the bytes, even if they are not valid UTF-8.
    content = F.array_join(F.col("pieces.content").cast("array<string>"), "").cast(
        "binary"
    )
    return bundles.select(
        *requests.columns,
        F.when(is_complete, 200).otherwise(404).alias("status"),
        F.when(
            is_complete, paths.media_type(first_path, BUNDLE_MEDIA_TYPES, "text/plain")
        ).alias("mime_type"),
        F.when(is_complete, content).alias("content"),
    )

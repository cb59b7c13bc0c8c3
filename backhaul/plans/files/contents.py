"""Jobs that compress, transcode and edit files, and maintain line-based text datasets.

If `folder` is set, a job reads the files under `data_dir` instead of the `stored_files` table. Source files
are never modified.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions import codecs, text
from backhaul.functions.labels import first_matching_label
from backhaul.plans import job
from backhaul.scratch import resolve_output_folder
from backhaul.sources import archives
from backhaul.sources.files import read_files, scan_files
from backhaul.sources.folders import resolve_uri
from backhaul.sources.outputs import (
    publish,
    publish_with_quarantine,
    write_report,
    superseded,
)
from backhaul.sources.tables import read_table
from backhaul.sources.text import append_lines, overwrite_lines, read_lines

BYTE_ORDER_MARK = "\ufeff"


@job
def append_text_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    compression: str = "none",
) -> DataFrame:
    """Write the lines of documents and conversations to a single text dataset.

    Documents overwrite the dataset, then conversations are appended. Returns each distinct line in the written
    dataset with its count; empty lines are dropped. The report lists previous output folders as `superseded`.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    dataset_path = f"{out_dir}/lines"
    for write, table in (
        (overwrite_lines, "documents"),
        (append_lines, "conversations"),
    ):
        lines = read_table(spark, data_dir, table).select(
            F.explode(text.lines(F.col("text"))).alias("line")
        )
        write(lines, dataset_path, compression)
    write_report(spark, out_dir, superseded=superseded(spark, dataset_path))
    return (
        read_lines(spark, dataset_path)
        .groupBy("line")
        .agg(F.count("*").alias("copies"))
    )


@job
def gzip_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    endings: tuple[str, ...] = (".txt", ".log"),
    folder: bool = False,
) -> DataFrame:
    """Gzip text and log files, and verify that each archive decompresses.

    Returns one row per file version, with the size and digest of its decompressed archive. Archives are named
    `<file_id>-<name>.gz` and sharded across subfolders, since file systems limit the entries per directory. A
    manifest maps each archive to its path.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    compress = partial(
        archives.pack, resolve_uri(spark, f"{out_dir}/archives", create=True)
    )
    manifest = scan_files(
        spark, data_dir, folder, endings, compress, archives.COMPRESSED_SCHEMA
    )
    return publish(manifest, f"{out_dir}/manifest").drop("archive")


@job
def gunzip_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    folder: bool = False,
) -> DataFrame:
    """Decompress gzip files into a table of paths and binary content.

    Returns one row per archive. An archive that is empty, truncated, corrupt or has trailing bytes is not `intact`
    and is quarantined with no partial output. Files are stored in 1 MiB parts, numbered from 1, to support any size.
    """
    parts = scan_files(
        spark, data_dir, folder, [".gz"], archives.unpack, archives.DECOMPRESSED_SCHEMA
    )
    first_parts = publish_with_quarantine(
        parts, f"{resolve_output_folder(spark, out_dir)}/files", "reason"
    ).where("part_no = 1")
    return first_parts.selectExpr(
        "file_id", "plain_path", "reason IS NULL AS intact", "size_bytes", "content_md5"
    )


@job
def normalize_encoding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    target: str = "utf-8",
    default_charset: str = "utf-8",
    endings: tuple[str, ...] = (".txt", ".md"),
    folder: bool = False,
) -> DataFrame:
    """Transcode text files from mixed encodings to a target encoding.

    The target is UTF-8 without a byte order mark, or GBK for each text that GBK can encode; each written row records
    its charset. `default_charset` is assumed for files that declare none. Files with an unknown charset or invalid
    bytes are quarantined unchanged.
    """
    if target not in ("utf-8", "gbk"):
        raise ValueError(f"target must be 'utf-8' or 'gbk', not {target!r}")
    source_charset = F.col("source")
    raw_text = F.col("raw")
    clean_text = F.col("text")
    had_bom = F.when(
        raw_text.isNotNull(),
        (source_charset == "utf-8") & raw_text.startswith(BYTE_ORDER_MARK),
    )
    decoded = (
        read_files(spark, data_dir, folder, endings)
        .withColumn(
            "source",
            codecs.normalize_charset(F.coalesce("charset", F.lit(default_charset))),
        )
        .withColumn("raw", codecs.decode(F.col("content"), source_charset))
        .withColumn(
            "text", F.when(had_bom, F.substr(raw_text, F.lit(2))).otherwise(raw_text)
        )
        .withColumn("gbk", codecs.encode_gbk(clean_text))
    )
    use_gbk = F.lit(target == "gbk") & F.col("gbk").isNotNull()
    converted = decoded.select(
        "file_id",
        first_matching_label(
            {
                "unknown_charset": source_charset.isNull(),
                "invalid_bytes": raw_text.isNull(),
            }
        ).alias("error"),
        had_bom.alias("had_bom"),
        F.octet_length(clean_text).cast("long").alias("utf8_bytes"),
        F.length("gbk").cast("long").alias("gbk_bytes"),
        "file_path",
        F.when(use_gbk, "gbk").when(raw_text.isNotNull(), "utf-8").alias("charset"),
        F.coalesce(
            F.when(use_gbk, F.col("gbk")), clean_text.cast("binary"), "content"
        ).alias("content"),
    )
    published = publish_with_quarantine(
        converted, f"{resolve_output_folder(spark, out_dir)}/files", "error"
    )
    content = F.when(F.col("error").isNull(), F.col("content"))
    charset = F.col("charset")
    round_trip_text = (
        codecs.decode(content, charset) if target == "gbk" else content.cast("string")
    )
    return published.select(
        "file_id",
        "error",
        "had_bom",
        round_trip_text.alias("text"),
        "utf8_bytes",
        "gbk_bytes",
    )


@job
def replace_in_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    old: str = "foo",
    new: str = "bar",
    endings: tuple[str, ...] = (".txt", ".md", ".js", ".css"),
    folder: bool = False,
) -> DataFrame:
    """Replace the first occurrence of `old` with `new` in each text file, at the byte level.

    Both strings must be ASCII. All other bytes are preserved, so the file's encoding doesn't matter. Returns the
    offset of each match and the digest of the result.
    """
    match_position = F.nullif(
        F.instr(codecs.decode_latin1(F.col("content")), old), F.lit(0)
    )
    replaced = F.overlay(
        "content",
        F.lit(new.encode("ascii")),
        F.col("found_at"),
        len(old.encode("ascii")),
    )
    edited = (
        read_files(spark, data_dir, folder, endings)
        .withColumn("found_at", match_position)
        .select(
            "file_id",
            "file_path",
            F.expr("found_at - 1L AS match_offset"),
            F.coalesce(replaced, "content").alias("content"),
        )
    )
    published = publish(edited, f"{resolve_output_folder(spark, out_dir)}/files")
    return published.selectExpr(
        "file_id", "match_offset", "md5(content) AS content_md5"
    )

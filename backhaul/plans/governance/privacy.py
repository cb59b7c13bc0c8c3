"""Mask personally identifiable information (PII) and apply retention to the request log.

The default key and salt are for tests only; pass your own.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions.digests import hmac_sha256, salted_md5
from backhaul.functions.labels import first_matching_label
from backhaul.functions.masks import build_masking_functions
from backhaul.plans import command, job
from backhaul.scratch import resolve_output_folder
from backhaul.sources.outputs import publish, read_published, write_report, superseded
from backhaul.sources.tables import read_table

TEST_KEY = "secret"
TEST_SALT = "abc"

# Maps each output column to its source column and masking method. Unlisted columns are dropped.
REQUEST_POLICY = {
    "request_id": ("request_id", "keep"),
    "ts": ("ts", "keep"),
    "status": ("status", "keep"),
    "client_hash": ("client_id", "hash"),
    "masked_addr": ("remote_addr", "mask_address"),
    "masked_user": ("remote_user", "mask_name"),
    "url_path": ("url", "strip_query"),
}

# Maximum request age in days for each storage tier.
TIER_LIMITS = {"hot": 7, "cold": 14, "archive": 28}


@job
def mask_request_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    policy: Mapping[str, Sequence[str]] = REQUEST_POLICY,
    key: str = TEST_KEY,
) -> DataFrame:
    """Write a masked copy of the request log that is safe to share.

    `policy` maps each output column to its source column and masking method; all other columns are dropped. Hashed
    values remain joinable but cannot be guessed without the key.
    """
    masking_functions = build_masking_functions(key)
    if unknown_methods := {method for _, method in policy.values()} - set(
        masking_functions
    ):
        raise ValueError(f"Unknown treatments: {sorted(unknown_methods)}")
    required_columns = dict.fromkeys(
        ["request_id", *(source for source, _ in policy.values())]
    )
    requests = (
        read_table(spark, data_dir, "http_requests")
        .select(*required_columns)
        .distinct()
    )
    masked = requests.select(
        *(
            masking_functions[method](F.col(source)).alias(name)
            for name, (source, method) in policy.items()
        )
    )
    return publish(masked, f"{resolve_output_folder(spark, out_dir)}/masked_requests")


def _build_hash_columns(
    value: Column, row_salt: Column, salt: str, key: str
) -> dict[str, Column]:
    return {
        "fixed_md5": salted_md5(value, F.lit(salt)),
        "row_salt": row_salt,
        "row_md5": salted_md5(value, row_salt),
        "hmac_sha256": hmac_sha256(value, key),
    }


@job
def keyed_fingerprints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    salt: str = TEST_SALT,
    key: str = TEST_KEY,
) -> DataFrame:
    """Write hashes of customer names, so they can be compared without exposing the plaintext.

    Each name gets an MD5 with the fixed `salt`, an MD5 with a random per-row salt, and an HMAC-SHA256 keyed with
    `key`. The MD5 hashes are only for matching legacy data.
    """
    random_salt = F.lpad(F.floor(F.rand() * 1000).cast("string"), 3, "0")
    salted = read_table(spark, data_dir, "shop_customers").withColumn(
        "row_salt", random_salt
    )
    hash_columns = _build_hash_columns(F.col("name"), F.col("row_salt"), salt, key)
    return publish(
        salted.withColumns(hash_columns).select("id", *hash_columns),
        f"{resolve_output_folder(spark, out_dir)}/fingerprints",
    )


@command
def verify_fingerprints(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    salt: str = TEST_SALT,
    key: str = TEST_KEY,
) -> DataFrame:
    """Check whether each customer's name `matches` all the hashes stored by `keyed_fingerprints`."""
    joined = read_table(spark, data_dir, "shop_customers").join(
        read_published(spark, f"{out_dir}/fingerprints"), "id", "left"
    )
    expected = _build_hash_columns(F.col("name"), F.col("row_salt"), salt, key)
    return joined.select(
        "id", (F.array(*expected) == F.array(*expected.values())).alias("matches")
    )


@job
def apply_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    today: date = date(2022, 2, 1),
    tiers: Mapping[str, int] = TIER_LIMITS,
) -> DataFrame:
    """Partition requests into storage tiers by age, dropping those older than the last tier allows.

    `tiers` maps each tier to its maximum request age in days. All tiers are replaced atomically, so a rerun on a
    later day never leaves a request in two tiers. Folders from previous runs still contain their requests; the report
    lists them as `superseded`, and expired data is not fully purged until their owner deletes them.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    age_days = F.datediff(F.lit(today), F.col("ts").cast("date"))
    tier = first_matching_label(
        {name: age_days <= tiers[name] for name in sorted(tiers, key=tiers.get)}
    )
    requests = read_table(spark, data_dir, "http_requests")
    retained = (
        requests.where(tier.isNotNull())
        .distinct()
        .withColumns({"age_days": age_days, "tier": tier})
    )
    published = publish(retained, f"{out_dir}/requests", ["tier"])
    expired_count = (
        requests.where(tier.isNull()).select("request_id").distinct().count()
    )
    write_report(
        spark,
        out_dir,
        expired=expired_count,
        superseded=superseded(spark, f"{out_dir}/requests"),
    )
    return published.select("request_id", "ts", "age_days", "tier")

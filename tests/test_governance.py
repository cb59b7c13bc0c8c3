"""Tests for fingerprints, masking, retention, warehouse layers and segmentation. Keys and salts are dummy values."""

import hashlib
import hmac
import re
from collections import Counter
from datetime import date
from pathlib import Path
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from backhaul.functions.digests import hmac_sha256
from backhaul.operators.warehouse import build_detail_layer
from backhaul.plans.governance import dictionary, privacy, warehouse
from backhaul.plans.shop.model import read_shop
from backhaul.sources.outputs import (
    accepted,
    get_current_version_path,
    read_latest_report,
    quarantined,
    read_published,
)
from tests.support import (
    assert_rows,
    read_distinct_sorted_rows,
    physical_plan,
    collect_rows,
    settings,
)


@pytest.mark.parametrize("key", ["", "secret", "钥" * 30])
def test_fingerprints_match_standard_library(spark, hostile_dir, key):
    names = {
        row["id"]: row["name"].encode()
        for row in read_distinct_sorted_rows(hostile_dir, "shop_customers")
    }
    for customer_id, fixed, row_salt, salted, keyed in collect_rows(
        privacy.keyed_fingerprints(spark, hostile_dir, key=key)
    ):
        name = names.pop(customer_id)
        assert re.fullmatch("[0-9]{3}", row_salt)
        assert [fixed, salted] == [
            hashlib.md5(name + b":" + salt.encode()).hexdigest()
            for salt in ("abc", row_salt)
        ]
        assert keyed == hmac.new(key.encode(), name, "sha256").hexdigest()
    assert not names


def test_changed_and_unknown_values_fail_verification(
    spark, tables, hostile_dir, out_dir
):
    privacy.keyed_fingerprints(spark, hostile_dir, out_dir)
    tables.add(
        "shop_customers",
        [
            read_distinct_sorted_rows(hostile_dir, "shop_customers")[0],
            (2, "renamed"),
            (999, "new"),
        ],
    )
    assert_rows(
        privacy.verify_fingerprints(spark, tables.path, out_dir),
        [(1, True), (2, False), (999, False)],
    )


def test_documented_redaction_regex_hides_hmac_key_in_query_plans(spark, capsys):
    hashed_df = spark.range(1).select(
        hmac_sha256(F.col("id").cast("string"), "secret").alias("hash")
    )
    [padded_key, _] = re.findall("[0-9A-F]{128}", physical_plan(hashed_df))
    with settings(spark, {"spark.sql.redaction.string.regex": "0x[0-9A-F]{128}"}):
        hashed_df.explain(True)
    assert padded_key not in capsys.readouterr().out


def test_masking_writes_only_policy_columns(spark, hostile_dir, out_dir):
    privacy.mask_request_log(
        spark, hostile_dir, out_dir, policy={"user": ("remote_user", "mask_name")}
    )
    masked_df = read_published(spark, f"{out_dir}/masked_requests")
    assert masked_df.count() == len(
        read_distinct_sorted_rows(hostile_dir, "http_requests")
    )
    assert_rows(masked_df.distinct(), [(None,), ("",), ("a",), ("😀**",)])
    with pytest.raises(ValueError, match="blur"):
        privacy.mask_request_log(
            spark, hostile_dir, policy={"user": ("remote_user", "blur")}
        )


def test_retention_rerun_leaves_each_request_in_one_tier_or_expired(
    spark, sample_dir, out_dir
):
    for today in (date(2022, 2, 1), date(2022, 2, 5)):
        privacy.apply_retention(spark, sample_dir, out_dir, today=today)
    retained_df = read_published(spark, f"{out_dir}/requests")
    assert retained_df.count() + read_latest_report(spark, out_dir)["expired"] == len(
        read_distinct_sorted_rows(sample_dir, "http_requests")
    )
    assert "body" in retained_df.columns
    version_dirs = {str(tier_dir.parent) for tier_dir in Path(out_dir).rglob("tier=*")}
    assert version_dirs - set(read_latest_report(spark, out_dir)["superseded"]) == {
        get_current_version_path(spark, f"{out_dir}/requests")
    }


def test_database_drop_persists_and_recreation_does_not_restore_tables(
    spark, hostile_dir, out_dir
):
    dictionary.catalog_databases(
        spark, hostile_dir, out_dir, layout={"a": ["nation", "part"], "b": ["nation"]}
    )
    assert_rows(
        dictionary.drop_databases(spark, out_dir, names=("a", "unknown")),
        [("b", "nation")],
    )
    catalog_df = dictionary.catalog_databases(
        spark.newSession(), hostile_dir, out_dir, layout={"a": ["supplier"]}
    )
    assert_rows(
        catalog_df.select("database_name", "table_name").distinct(),
        [("a", "supplier"), ("b", "nation")],
    )
    with pytest.raises(ValueError, match="name"):
        dictionary.drop_databases(spark, out_dir, names=("../b",))


def test_sales_layers_reconcile_revenue_and_line_counts(spark, hostile_dir, out_dir):
    report_df = warehouse.build_sales_layers(
        spark, hostile_dir, out_dir
    ).withColumnRenamed("revenue", "amount")
    detail_df = read_published(spark, f"{out_dir}/detail")
    layers = (
        accepted(detail_df),
        read_published(spark, f"{out_dir}/summary"),
        report_df,
    )
    assert len({layer.agg(F.sum("amount")).first()[0] for layer in layers}) == 1
    assert detail_df.count() == len(
        read_distinct_sorted_rows(hostile_dir, "shop_order_items")
    )
    reasons = ["missing_order", "missing_customer", "zero_quantity", "duplicate"]
    assert_rows(quarantined(detail_df).select("reason").distinct(), zip(reasons))


@pytest.mark.parametrize("is_hot", [False, True])
def test_detail_layer_shuffles_lines_once_unless_skewed_and_preserves_rejection_reasons(
    spark, tables, is_hot
):
    price = Decimal(1)
    cases = [
        *[((1, 1, "hat", 1, price), None)] * 2,
        *[((2, 1, " hat ", 1, price), "duplicate")] * 2,
        ((None, 1, "hat", 1, price), None),
        ((3, 1, "hat", 2, price), None),
        *[((key, 2, None, 1, price), None) for key in (4, 5)],
        *[((key, 2, "hat", None, price), None) for key in (6, 7)],
        *[((key, 2, "hat", 1, None), None) for key in (8, 9)],
        *[((key, 3, "hat", 0, price), "zero_quantity") for key in (10, 11)],
        *[((key, 4, "hat", 1, price), "missing_customer") for key in (12, 13)],
        *[((key, None, "hat", 1, price), "missing_order") for key in (14, 15)],
        *[((key, key, "cap", 1, price), None) for key in range(100, 1_000)],
        *[
            ((key, 100, "cap", 1, price), "duplicate")
            for key in range(1_000, 1_300)
            if is_hot
        ],
    ]
    tables.add("shop_customers", [(1, "Customer 1")])
    tables.add(
        "shop_orders",
        [
            (key, None if key == 4 else 1, date(2022, 1, 1), price)
            for key in range(1_000)
        ],
    )
    tables.add("shop_order_items", [line for line, _ in cases])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        detail_df = build_detail_layer(*read_shop(spark, tables.path))
        keys = re.findall(
            r"Exchange hashpartitioning\((.*?), \d+\)",
            re.sub(r"#\d+L?", "", physical_plan(detail_df)),
        )
        assert_rows(
            detail_df.select("id", "reason"),
            [(line[0], reason) for line, reason in cases],
        )
    # The join also shuffles the orders. The plan that lets Spark split skewed partitions is only used with a hot key.
    skew_keys = [
        "_key_hash, order_id",
        "_key_hash, order_id",
        "order_id, product_name, quantity, price, _slice",
    ]
    assert Counter(skew_keys if is_hot else ["order_id"] * 2) <= Counter(keys)
    assert is_hot or sum("order_id" in key for key in keys) == 2


def test_custom_quality_rules(spark, hostile_dir):
    rules = [
        ("named", "customers", "count(*)", "count(name)"),
        ("none", "lines", "count_if(false)", "count_if(false)"),
    ]
    assert_rows(
        warehouse.quality_report(spark, hostile_dir, rules=rules),
        [("named", 36, 36, 1.0), ("none", 0, 0, None)],
    )


def test_segments_have_low_inertia_and_assign_customers_to_nearest_centroid(
    spark, sample_dir
):
    _, recency, orders, spend, labels = np.array(
        collect_rows(warehouse.customer_segments(spark, sample_dir)), float
    ).T
    features = np.column_stack([recency, np.log1p(orders), np.log1p(spend.clip(0))])
    features = (features - features.mean(0)) / features.std(0)
    assert set(labels) == {0, 1, 2, 3, 4}
    centroids = np.array([features[labels == label].mean(0) for label in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(features)), labels.astype(int)].sum()
        <= 0.6 * (features**2).sum()
    )


def test_few_distinct_customers_produce_fewer_segments(spark, tables):
    tables.add("shop_customers", [(key, "") for key in range(7)])
    tables.add(
        "shop_orders",
        [(key, key, date(2022, 1, 1), Decimal(key - 4)) for key in range(9)],
    )
    segments_df = warehouse.customer_segments(spark, tables.path).select(
        "customer_id", "segment"
    )
    assert_rows(segments_df, [(key, max(key - 4, 0)) for key in range(7)])

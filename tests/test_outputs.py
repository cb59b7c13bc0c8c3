"""Tests for table publishing, the shared scratch folder and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from backhaul import cli, scratch
from backhaul.plans import get_all_jobs
from backhaul.sources import outputs, tables
from tests.support import Tables, assert_rows, collect_rows


def test_failed_write_preserves_existing_table(spark, out_dir):
    outputs.publish(spark.range(2), out_dir)
    with pytest.raises(PySparkException):
        outputs.publish(
            spark.range(9).select(
                F.when(F.col("id") == 8, F.raise_error("stop")).otherwise(1)
            ),
            out_dir,
        )
    assert_rows(outputs.read_published(spark, out_dir), [(0,), (1,)])


def test_publish_can_overwrite_its_source_table(spark, out_dir):
    outputs.publish(
        outputs.publish(spark.range(2), out_dir).selectExpr("id + 10 AS id"), out_dir
    )
    assert_rows(outputs.read_published(spark, out_dir), [(10,), (11,)])


def test_partition_columns_preserve_type_and_position(spark, out_dir):
    outputs.publish(spark.sql("SELECT '007' AS part, 1 AS id"), out_dir, ["part"])
    assert_rows(outputs.read_published(spark, out_dir), [("007", 1)])


def test_reading_an_unpublished_table_fails(spark, out_dir):
    with pytest.raises(FileNotFoundError):
        outputs.read_published(spark, out_dir)


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.resolve_output_folder(
        spark, None
    )


def test_cluster_requires_checkpoint_dir():
    spark_stub = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark_stub)


def test_only_small_tables_are_repartitioned(spark, out_dir, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    single_file_df = outputs.publish(spark.range(parallelism, numPartitions=1), out_dir)
    multi_file_df = outputs.publish(
        spark.range(parallelism, numPartitions=parallelism), out_dir
    )
    assert (
        tables.repartition_if_small(single_file_df).rdd.getNumPartitions()
        == parallelism
    )
    assert tables.repartition_if_small(multi_file_df) is multi_file_df
    monkeypatch.setattr(tables, "_ROW_GROUP_BYTES", 1)
    assert tables.repartition_if_small(single_file_df) is single_file_df


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(args)


def test_default_job_is_revenue_share(spark, command_line, sample_dir, out_dir, capsys):
    command_line("--input", sample_dir, "--output", out_dir)
    assert "revenue_share" in capsys.readouterr().out
    published_df = outputs.read_published(spark, f"{out_dir}/revenue_share")
    assert_rows(
        published_df, collect_rows(get_all_jobs()["revenue_share"](spark, sample_dir))
    )


def test_cli_options_are_passed_to_job(spark, command_line, sample_dir, out_dir):
    options = ["--today", "2022-01-31", "--tiers", '{"today": 0}', "--show", "0"]
    command_line(
        "apply_retention", "--input", sample_dir, "--output", out_dir, *options
    )
    assert_rows(
        outputs.read_published(spark, f"{out_dir}/requests")
        .select("tier", "age_days")
        .distinct(),
        [("today", 0)],
    )
    assert outputs.read_latest_report(spark, out_dir)["expired"] > 0


def test_document_filters_accept_sql_expressions(
    spark, command_line, tmp_path, out_dir
):
    input_tables = Tables(tmp_path / "people")
    input_tables.add(
        "person_docs", [(1, '{"hobbies": ["go"]}'), (2, '{"name": "a"}'), (3, "[]")]
    )
    common_args = ["--input", input_tables.path, "--output", out_dir, "--show", "0"]
    command_line(
        "find_documents", *common_args, "--filters", '{"busy": "size(hobbies) > 0"}'
    )
    assert_rows(
        outputs.read_published(spark, f"{out_dir}/find_documents"),
        [("busy", 1, 1, True)],
    )
    command_line("delete_documents", *common_args, "--condition", "name IS NULL")
    assert_rows(
        outputs.read_published(spark, f"{out_dir}/person_docs").select("doc_id"),
        [(2,), (3,)],
    )


def test_every_job_has_help_and_is_in_the_readme(capsys):
    parser = cli.build_parser()
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name in get_all_jobs(with_commands=True):
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out
        assert f"`{name}`" in readme

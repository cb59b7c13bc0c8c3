"""Derived string, numeric, date and audit columns."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backhaul.functions import numbers, text, times
from backhaul.plans import command, job
from backhaul.plans.shop.model import read_queued_requests
from backhaul.scratch import resolve_output_folder
from backhaul.sources.outputs import publish
from backhaul.sources.tables import read_table, table_path


@job
def name_text_columns(
    spark: SparkSession, data_dir: str, *, compare_with: str = "蔺槐渚"
) -> DataFrame:
    """Derive substring, padding, length, comparison and encoding columns from each customer name.

    Positions and lengths are in code points, except `byte_count`. Trimming removes ASCII spaces only.
    """
    name = F.col("name")
    encoded = text.to_base64(name)
    code = text.first_code(name)
    derived = {
        "bracketed": F.concat(F.lit("["), name, F.lit("]")),
        "left_two": F.left(name, F.lit(2)),
        "right_one": F.right(name, F.lit(1)),
        "middle": F.substring(name, 2, 2),
        "lower_name": F.lower(name),
        "upper_name": F.upper(name),
        "left_padded": F.lpad(name, 8, "*"),
        "right_padded": F.rpad(name, 8, "*"),
        "left_trimmed": F.ltrim(name),
        "right_trimmed": F.rtrim(name),
        "space_at": F.locate(" ", name),
        "byte_count": F.octet_length(name),
        "char_count": F.char_length(name),
        "compared": text.compare_strings(name, F.lit(compare_with)),
        "encoded": encoded,
        "decoded": F.unbase64(encoded).cast("string"),
        "first_code": code,
        "first_char": F.when(name == "", "").otherwise(text.code_to_character(code)),
    }
    return (
        read_table(spark, data_dir, "shop_customers")
        .withColumns(derived)
        .select("id", *derived)
    )


@job
def line_number_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive arithmetic, rounding, bitwise and base conversion columns from each order line's price and quantity.

    Monetary values stay decimal and ties round away from zero. Division by a zero quantity returns null. Bitwise
    operations use signed 64-bit integers.
    """
    price = F.col("price")
    quantity = F.col("quantity")
    amount = price * quantity
    quantity_long = quantity.cast("long")
    derived = {
        "amount": amount,
        "added": price + quantity,
        "subtracted": price - quantity,
        "ratio": F.try_divide(price.cast("double"), quantity),
        "remainder": F.try_mod(price, quantity),
        "absolute": F.abs(amount),
        "rounded_up": F.ceil(amount).cast("long"),
        "rounded_down": F.floor(amount).cast("long"),
        "rounded": F.round(amount, 1),
        "truncated": numbers.truncate(amount, 1),
        "formatted": numbers.grouped_digits(amount, 1),
        "and_six": quantity_long.bitwiseAND(6),
        "or_six": quantity_long.bitwiseOR(6),
        "xor_six": quantity_long.bitwiseXOR(6),
        "inverted": F.bitwise_not(quantity_long),
        "shifted_left": F.shiftleft(quantity_long, 2),
        "shifted_right": F.shiftrightunsigned(quantity_long, 2),
        "base_2": F.bin(quantity_long),
        "base_8": numbers.unsigned_digits(quantity_long, 8),
        "base_16": F.hex(quantity_long),
    }
    return (
        read_table(spark, data_dir, "shop_order_items")
        .withColumns(derived)
        .select("id", *derived)
    )


@job
def event_math_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute powers, logarithms and trigonometric functions of each event's value.

    `x` is the value divided by 100. Undefined or non-finite results become null, so NaN cannot propagate to
    downstream sums.
    """
    x = F.col("x")
    derived = {
        "exp_x": F.exp(x),
        "ln_x": F.ln(x),
        "log2_x": F.log2(x),
        "log10_x": F.log10(x),
        "cube_x": F.pow(x, 3),
        "sqrt_x": F.sqrt(x),
        "sin_x": F.sin(x),
        "cos_x": F.cos(x),
        "tan_x": F.tan(x),
        "cot_x": F.cot(x),
        "asin_x": F.asin(x),
        "acos_x": F.acos(x),
        "atan_x": F.atan(x),
    }
    events = read_table(spark, data_dir, "events").withColumn(
        "x", numbers.finite_or_null(F.col("value")) / 100
    )
    finite_columns = [
        numbers.finite_or_null(F.col(name)).alias(name) for name in derived
    ]
    return events.withColumns(derived).select("event_id", "x", *finite_columns)


@job
def change_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract date and time parts from each queued order write's timestamp and compare it with the order date.

    Returns one row per request. Differences are truncated towards zero, and are null if the order date is null.
    `timing` flags backdated writes.
    """
    ts, order_date = F.col("ts"), F.col("order_date")
    change_date = ts.cast("date")
    elapsed = ts - order_date.cast("timestamp_ntz")
    derived = {
        "change_date": change_date,
        "change_time": times.format_time_of_day(ts),
        "ts_year": F.year(ts),
        "ts_month": F.month(ts),
        "ts_day": F.day(ts),
        "ts_hour": F.hour(ts),
        "ts_minute": F.minute(ts),
        "ts_second": F.second(ts),
        "day_100": F.date_add(F.trunc(change_date, "year"), 99),
        "hour_start": times.format_time_of_day(times.hour_start(ts)),
        "due_date": F.date_add(order_date, 30),
        "week_before": F.date_sub(order_date, 7),
        "days_between": F.datediff(change_date, order_date),
        "hours_between": times.count_whole_units(elapsed, "1 HOUR"),
        "seconds_between": times.count_whole_units(elapsed, "1 SECOND"),
        "effective_date": F.ifnull(order_date, change_date),
        "other_date": F.nullif(order_date, change_date),
        "timing": F.when(order_date < change_date, "backdated").otherwise("current"),
    }
    save_requests = (
        read_queued_requests(spark, data_dir, "save_order")
        .select("seq", "ts", "order_date")
        .distinct()
    )
    return save_requests.withColumns(derived).select("seq", *derived)


@job
def audit_stamp_orders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the orders, adding audit columns that record when, where and by whom they were loaded.

    Each row also gets two unique ids and a random value. The audit columns are materialized before they are read, so
    their values are stable across reads.
    """
    now = datetime.now(UTC)
    audit_columns = {
        "loaded_at": times.moment(now),
        "load_date": F.lit(now.date()),
        "load_time": F.lit(f"{now:%H:%M:%S}"),
        "row_uuid": F.expr("uuid()"),
        "short_id": F.monotonically_increasing_id(),
        "draw": F.rand(),
        "loaded_by": F.current_user(),
        "database_name": F.current_database(),
        "engine_version": F.version(),
        "text_rules": F.concat(F.lit("UTF-8 "), F.collation(F.lit(""))),
    }
    orders = read_table(spark, data_dir, "shop_orders").withColumns(audit_columns)
    return publish(
        orders, f"{resolve_output_folder(spark, out_dir)}/shop_orders"
    ).select("id", "total_amount", *audit_columns)


def with_parsed_timestamp(df: DataFrame, column: str) -> DataFrame:
    """Parse a string column into `parsed_at`, `parsed_date` and `parsed_time`; all are null for invalid input."""
    parsed = F.col("parsed_at")
    return df.withColumn("parsed_at", times.parse_timestamp(F.col(column))).withColumns(
        {
            "parsed_date": parsed.cast("date"),
            "parsed_time": times.format_time_of_day(parsed),
        }
    )


@command
def parse_date_column(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str = "kv_commands",
    column: str = "text_value",
) -> DataFrame:
    """Parse dates and times from a string column of any table.

    Accepts a valid calendar date as 'yyyy-MM-dd', optionally followed by a space or 'T' and a time with up to six
    fractional digits. Invalid values return null instead of rolling over or failing the job.
    """
    return with_parsed_timestamp(
        spark.read.parquet(table_path(data_dir, table)), column
    )

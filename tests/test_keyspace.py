import itertools
import random
from datetime import timedelta

import pytest
from backhaul.operators.keyspace import get_current_strings, sample_keys, scan_keys
from backhaul.plans.keyspace import strings
from backhaul.sources.outputs import quarantined, read_published
from backhaul.sources.tables import read_table
from tests.models import keyspace as model
from tests.support import assert_rows, at, executed_plans, collect_rows


def add_commands(tables, *commands: tuple) -> None:
    """Add `(command, key, fields)` entries to `kv_commands` with timestamps one second apart."""
    rows = [
        {
            "seq": seq,
            "ts": at(seq),
            "db": 0,
            "command": command,
            "key_name": key,
            **fields,
        }
        for seq, (command, key, fields) in enumerate(commands)
    ]
    tables.add("kv_commands", rows)


def assert_trace_matches_replay(spark, tables) -> tuple[int, int]:
    """Assert that `kv_trace_renames` matches a sequential replay. Return its iteration and Python stage counts."""
    with executed_plans(spark) as plans:
        result_df = strings.kv_trace_renames(spark, tables.path)
    assert_rows(result_df, model.kv_trace_renames(tables.path))
    return sum("AS target_after" in plan for plan in plans), sum(
        "MapInArrow" in plan for plan in plans
    )


def test_long_rename_chain_converges_in_few_iterations(spark, tables):
    chain = [
        (("RENAME", "RENAMENX")[step % 2], f"k{step}", {"new_key": f"k{step + 1}"})
        for step in range(1600)
    ]
    add_commands(tables, ("SET", "k0", {"text_value": "v"}), *chain)
    assert assert_trace_matches_replay(spark, tables) == (12, 0)


def test_overwriting_renames_on_hot_keys_use_no_python_stages(spark, tables):
    rng = random.Random(3)
    commands = rng.choices(["RENAME", "SET", "DEL"], [60, 2, 1], k=2_000)
    add_commands(
        tables,
        *(
            (cmd, f"k{rng.randrange(4)}", {"new_key": f"k{rng.randrange(4)}"})
            for cmd in commands
        ),
    )
    iterations, python_stages = assert_trace_matches_replay(spark, tables)
    assert 1 < iterations <= 12 and python_stages == 0


@pytest.mark.parametrize("keys", [4, 30])
def test_interleaved_renames_and_moves_match_sequential_replay(spark, tables, keys):
    rng = random.Random(keys)
    commands = rng.choices(
        ["RENAMENX", "RENAME", "MOVE", "SET", "DEL"], [8, 2, 1, 2, 1], k=240
    )
    add_commands(
        tables,
        *(
            (
                cmd,
                f"k{rng.randrange(keys)}",
                {"new_key": f"k{rng.randrange(keys)}", "amount": 1},
            )
            for cmd in commands
        ),
    )
    assert_trace_matches_replay(spark, tables)


def test_sequentially_dependent_renames_take_bounded_iterations(spark, tables):
    rng = random.Random(0)
    key_pairs = (rng.sample("abcdefghij", 2) for _ in range(800))
    renames = [
        ("RENAMENX", source, {"new_key": target}) for source, target in key_pairs
    ]
    add_commands(
        tables, *(("SET", key, {"text_value": key}) for key in "abcde"), *renames
    )
    iterations, python_stages = assert_trace_matches_replay(spark, tables)
    assert iterations <= 25 and python_stages == 1


def test_rejected_renames_are_quarantined_with_reason(spark, tables, out_dir):
    requests = [
        ("RENAME", "a", "x"),
        ("RENAMENX", "b", "c"),
        ("RENAME", "d", "y"),
        ("RENAME", "e", "y"),
    ]
    renames = [
        (command, source, {"new_key": target}) for command, source, target in requests
    ]
    add_commands(tables, *(("SET", key, {}) for key in "abcde"), *renames)
    assert_rows(
        strings.kv_rekey(spark, tables.path, out_dir).select("key_name"), zip("xbcde")
    )
    reasons = dict(
        collect_rows(
            quarantined(read_published(spark, f"{out_dir}/requests")).select(
                "key_name", "reason"
            )
        )
    )
    assert reasons.keys() == set("bde") and reasons["d"] == reasons["e"] != reasons["b"]


def test_ttl_as_of_mid_log_matches_sequential_replay(spark, hostile_dir):
    assert_rows(
        strings.kv_ttl(spark, hostile_dir, as_of=at(450)),
        model.kv_ttl(hostile_dir, at(450)),
    )


def test_expired_key_cannot_be_renewed_and_ttl_rounds_half_up(spark, tables):
    add_commands(
        tables,
        *[
            ("SET", "lapsed", {}),
            ("EXPIRE", "lapsed", {"amount": 1}),
            ("PERSIST", "lapsed", {}),
        ],
        *[("SET", "half", {}), ("PEXPIRE", "half", {"amount": 8500})],
        *[("SET", "far", {}), ("EXPIRE", "far", {"amount": 2**63 - 1})],
    )
    expected = [
        (0, "lapsed", -2, -2),
        (0, "half", 2500, 3),
        (0, "far", 2**63 - 1, 2**63 - 5),
    ]
    assert_rows(strings.kv_ttl(spark, tables.path, as_of=at(10)), expected)


def test_snapshot_as_of_timestamp(spark, tables):
    add_commands(tables, ("SET", "a", {"text_value": "first"}), ("DEL", "a", {}))
    snapshot_df = strings.kv_snapshot(
        spark, tables.path, as_of=at(1) - timedelta(microseconds=1)
    )
    assert_rows(snapshot_df, [(0, "a", "first", 0, at(0))])


def test_scan_keys_supports_glob_character_classes_and_escapes(spark, tables):
    add_commands(tables, *(("SET", key, {}) for key in ["ab", "cb", "*b", "[", "a.c"]))
    result_df = scan_keys(
        read_table(spark, tables.path, "kv_commands"),
        ["[a-b]b", "[^a*]b", r"\*?", "[", "a?", "a.c"],
    )
    expected = [
        ("[a-b]b", "ab"),
        ("[^a*]b", "cb"),
        (r"\*?", "*b"),
        ("[", "["),
        ("a?", "ab"),
        ("a.c", "a.c"),
    ]
    assert_rows(result_df.select("key_pattern", "key_name"), expected)


def test_sample_depends_on_seed_not_partitioning(spark, sample_dir):
    df = get_current_strings(read_table(spark, sample_dir, "kv_commands"))
    live_keys = set(collect_rows(df.select("db", "key_name")))
    sample = collect_rows(strings.kv_random_keys(spark, sample_dir))
    assert_rows(sample_keys(df.repartition(5), 10, 0), sample)
    assert set(collect_rows(sample_keys(df, 10, 1))) != set(sample)
    assert len({(db, key) for db, _, key, _ in sample} & live_keys) == len(sample)
    db_sizes = {db: sum(key_db == db for key_db, _ in live_keys) for db, _ in live_keys}
    expected = {
        (db, rank, size)
        for db, size in db_sizes.items()
        for rank in range(1, min(size, 10) + 1)
    }
    assert {(db, rank, size) for db, rank, _, size in sample} == expected

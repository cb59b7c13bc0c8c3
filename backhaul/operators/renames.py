"""Trace value lineage through chains of renames and moves of any length.

Each endpoint of a move is linked to the previous event on the same key. After a SET or DEL, the key's state is known
directly. After another move, the state is a pointer to that move's outcome. In each pass, a projection computes the
outcomes that can be determined so far, and a join replaces each pointer with the state it references. This pointer
jumping doubles the distance covered per pass, so chains and trees of renames resolve in a logarithmic number of passes
(Miller and Reif, 1985).

A non-overwriting move also requires its target to be empty. Such moves can have dependencies that pointer jumping
cannot shortcut: they form a comparator network, for which no parallel evaluation is known. Only the moves still
unresolved after the passes are simulated sequentially, with each connected component handled by a single task.
"""

import itertools
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.functions.pieces import map_partitions
from backhaul.operators import ordered
from backhaul.operators.graphs import find_connected_components
from backhaul.operators.joins import skew_safe_join
from backhaul.operators.keyspace import KEY_COLUMNS, with_move_targets
from backhaul.scratch import checkpoint, materialize, resolve_output_folder

_MOVE_ENDPOINTS = ("source", "target")
_IS_RESOLVED = "source_after.pointer IS NULL AND target_after.pointer IS NULL"


def _key_state_sql(pointer: str = "NULL", value: str = "NULL") -> str:
    """Build SQL for a key's state: the outcome of move `pointer.seq` at its `end`, or `value` if that is empty.

    Both fields are nullable and track the number of `moves` so far. A non-null `value` guarantees that the key exists.
    """
    return f"""named_struct(
        'pointer', CAST({pointer} AS struct<seq:long, end:string, moves:int>),
        'value', CAST({value} AS struct<origin_seq:long, moves:int>))"""


def _advance_state_sql(state: str, extra_moves: str) -> tuple[str, str]:
    """Build SQL for a state's pointer and value, with their move counts increased by `extra_moves`."""
    pointer = f"{state}.pointer"
    value = f"{state}.value"
    return (
        f"IF({pointer} IS NULL, NULL, struct({pointer}.seq, {pointer}.end, {pointer}.moves + {extra_moves} AS moves))",
        f"IF({value} IS NULL, NULL, struct({value}.origin_seq, {value}.moves + {extra_moves} AS moves))",
    )


def _link_prior_events(commands: DataFrame) -> DataFrame:
    """Return every move endpoint and every key's last event, each with the `prior` event on the same key."""
    is_write = "command IN ('SET', 'DEL')"
    events = (
        with_move_targets(commands)
        .where(
            f"{is_write} OR target_key IS NOT NULL AND (target_db != db OR target_key != key_name)"
        )
        .selectExpr(
            "seq",
            "command",
            f"""inline(IF({is_write},
                array(struct(db, key_name, string(NULL) AS end)),
                array(struct(db, key_name, 'source' AS end),
                      struct(target_db AS db, target_key AS key_name, 'target' AS end))))""",
        )
    )
    event = F.struct("seq", "command", "end")
    running_functions = {
        "prior": ordered.previous(event),
        "next_seq": ordered.next_value(F.col("seq")),
    }
    linked = ordered.with_running_values(
        events, KEY_COLUMNS, ["seq"], running_functions, drop_copies=True
    )
    return linked.where("end IS NOT NULL OR next_seq IS NULL")


def _build_moves(events: DataFrame) -> DataFrame:
    """Return one row per move, with the state of its `source` and `target` before the move."""
    # A RENAME always leaves its source empty.
    pointer = "IF(prior.end = 'target' OR prior.command IN ('RENAMENX', 'MOVE'), struct(prior.seq, prior.end, 0), NULL)"
    prior_state = _key_state_sql(
        pointer, "IF(prior.command = 'SET', struct(prior.seq, 0), NULL)"
    )
    states = (
        F.expr(f"any_value({prior_state}) FILTER (WHERE end = '{end}') AS {end}")
        for end in _MOVE_ENDPOINTS
    )
    moves = (
        events.where("end IS NOT NULL")
        .groupBy("seq", F.expr("command = 'RENAME' AS overwrites"))
        .agg(*states)
    )
    return moves.withColumn("target_taken", F.lit(None).cast("boolean"))


def _with_outcomes(moves: DataFrame) -> DataFrame:
    """Add the state of both endpoints after each move. An undetermined state points to the move itself."""
    incoming = _key_state_sql(*_advance_state_sql("source", "1"))
    empty = _key_state_sql()
    pointer = "IF(loser.pointer IS NULL, winner.pointer, struct(seq, 'target' AS end, 0 AS moves))"
    candidates = moves.selectExpr(
        "*",
        f"IF(overwrites, {incoming}, target) AS winner",
        f"IF(overwrites, target, {incoming}) AS loser",
    )
    return candidates.selectExpr(
        *moves.columns,
        f"""CASE WHEN overwrites OR source <=> {empty} OR target <=> {empty} OR NOT target_taken THEN {empty}
                 WHEN target.value IS NOT NULL OR target_taken THEN source
                 ELSE {_key_state_sql("struct(seq, 'source', 0)")} END AS source_after""",
        f"""CASE WHEN NOT target_taken THEN IF(overwrites, winner, loser)
                 WHEN winner.value IS NOT NULL OR target_taken AND NOT overwrites THEN winner
                 WHEN winner.pointer IS NULL THEN loser
                 ELSE {_key_state_sql(pointer, "loser.value")} END AS target_after""",
    )


def _explode_outcomes(moves: DataFrame) -> DataFrame:
    unpivot_sql = (
        "stack(2, 'source', source_after, 'target', target_after) AS (at_end, found)"
    )
    return moves.selectExpr("seq AS at_seq", unpivot_sql)


def _follow_pointers(moves: DataFrame, known_moves: DataFrame) -> DataFrame:
    """Drop the outcome columns and replace each pointer into `known_moves` with the outcome it references."""
    moves = moves.drop("source_after", "target_after")
    outcomes = _explode_outcomes(known_moves)
    for end in _MOVE_ENDPOINTS:
        keyed = moves.selectExpr(
            "*", f"{end}.pointer.seq AS at_seq", f"{end}.pointer.end AS at_end"
        )
        pointer, value = _advance_state_sql("found", f"{end}.pointer.moves")
        state = F.expr(
            f"IF(found IS NULL, {end}, {_key_state_sql(pointer, f'coalesce({value}, {end}.value)')})"
        )
        moves = (
            skew_safe_join(keyed, outcomes, ["at_seq", "at_end"], "left")
            .withColumn(end, state)
            .select(*moves.columns)
        )
    return moves


def _simulate_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Replay each sorted component and yield whether each move's target exists. Tracks only endpoint occupancy."""
    columns = (
        (column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
        for batch in batches
    )
    for _, component in itertools.groupby(
        (move for batch in columns for move in zip(*batch)), itemgetter(0)
    ):
        occupied = set()
        for (
            _,
            seq,
            overwrites,
            source_filled,
            source_end,
            target_filled,
            target_end,
        ) in component:
            has_source = source_filled or source_end in occupied
            has_target = target_filled or target_end in occupied
            occupied.difference_update((source_end, target_end))
            occupied_after = (
                has_source and has_target and not overwrites,
                has_source or has_target,
            )
            occupied.update(
                f"{seq} {end}"
                for end in itertools.compress(_MOVE_ENDPOINTS, occupied_after)
            )
            yield seq, has_target


def _resolve_components(moves: DataFrame) -> DataFrame:
    """Return `seq` and `target_taken` per move. Moves must reference only each other, and no endpoint twice."""
    dependencies = moves.selectExpr(
        "seq", "explode(array(source.pointer.seq, target.pointer.seq))"
    ).dropna()
    components = find_connected_components(dependencies).toDF("seq", "first")
    with_component = moves.join(components, "seq", "left").withColumn(
        "tangle", F.coalesce("first", "seq")
    )
    columns = ["tangle", "seq", "overwrites"]
    for end in _MOVE_ENDPOINTS:
        pointer = f"concat_ws(' ', {end}.pointer.seq, {end}.pointer.end)"
        columns += [
            f"{end}.value IS NOT NULL AS {end}_filled",
            f"{pointer} AS {end}_end",
        ]
    sorted_moves = (
        with_component.selectExpr(*columns)
        .repartition("tangle")
        .sortWithinPartitions("tangle", "seq")
    )
    return map_partitions(
        sorted_moves, _simulate_moves, "seq long, target_taken boolean"
    )


def _resolve_moves(events: DataFrame) -> DataFrame:
    """Return every move with its endpoints' prior states and outcomes. The outcomes contain no pointers."""
    spark = events.sparkSession
    moves = _build_moves(events)
    is_resolved = F.expr(_IS_RESOLVED)
    folder = resolve_output_folder(spark, None)
    for pass_no in itertools.count():
        evaluated = _with_outcomes(moves)
        evaluated.write.parquet(f"{folder}/pass={pass_no}")
        passes = spark.read.schema(
            evaluated.withColumn("pass", F.lit(0)).schema
        ).parquet(folder)
        first_pass, latest_pass = (
            passes.where(F.col("pass") == n).drop("pass") for n in (0, pass_no)
        )
        resolved = passes.where(is_resolved).drop("pass")
        unresolved = latest_pass.where(~is_resolved)
        num_unresolved, num_blocked = unresolved.selectExpr(
            "count(*)", "count_if(source_after.pointer.seq = seq)"
        ).first()
        if num_unresolved == 0:
            return resolved
        moves = _follow_pointers(
            unresolved, passes.where(is_resolved | (F.col("pass") == pass_no))
        )
        if num_blocked and pass_no > num_unresolved.bit_length() + 1:
            interdependent = _follow_pointers(
                first_pass.join(unresolved, "seq", "left_semi"), resolved
            )
            moves = moves.drop("target_taken").join(
                _resolve_components(materialize(interdependent)), "seq"
            )


def find_successful_moves(commands: DataFrame) -> DataFrame:
    """Return the `seq` of each rename or move that transferred a value."""
    moves = _resolve_moves(checkpoint(_link_prior_events(commands)))
    return moves.where(
        "source.value IS NOT NULL AND source_after.value IS NULL"
    ).select("seq")


def trace_value_lineage(commands: DataFrame) -> DataFrame:
    """Return the string keys at the end of the log, each with its value's originating SET and move count."""
    events = checkpoint(_link_prior_events(commands))
    latest = events.where("next_seq IS NULL")
    written = latest.where("command = 'SET'").selectExpr(
        *KEY_COLUMNS, "seq AS origin_seq", "0 AS moves"
    )
    outcomes = _explode_outcomes(_resolve_moves(events))
    moved = latest.selectExpr(*KEY_COLUMNS, "seq AS at_seq", "end AS at_end").join(
        outcomes, ["at_seq", "at_end"]
    )
    live_keys = written.union(
        moved.where("found.value IS NOT NULL").select(*KEY_COLUMNS, "found.value.*")
    )
    values = (
        commands.where("command = 'SET'")
        .selectExpr("seq AS origin_seq", "text_value")
        .distinct()
    )
    return live_keys.join(values, "origin_seq").select(
        *KEY_COLUMNS, "text_value", "origin_seq", "moves"
    )

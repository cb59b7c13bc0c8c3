"""Reference implementations of the key-value store jobs, replaying the command log sequentially."""

import math
from datetime import datetime, timedelta

from tests.support import read_distinct_sorted_rows


def _to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def kv_ttl(data_dir, as_of=datetime(2022, 2, 1)):
    expires_at, created_keys = {}, set()
    for row in read_distinct_sorted_rows(data_dir, "kv_commands"):
        key = (row["db"], row["key_name"])
        command = row["command"]
        now_ms = _to_epoch_millis(row["ts"])
        amount = row["amount"]
        sets_expiry = (
            command in ("EXPIRE", "PEXPIRE", "EXPIREAT", "PEXPIREAT")
            and amount is not None
        )
        if not sets_expiry and command not in ("SET", "DEL", "PERSIST"):
            continue
        if command == "DEL" or now_ms >= expires_at.get(key, math.inf):
            expires_at.pop(key, None)
        if command == "SET" or (command == "PERSIST" and key in expires_at):
            expires_at[key] = math.inf
            created_keys.add(key)
        elif sets_expiry and key in expires_at:
            expires_at[key] = amount * (1 if command[0] == "P" else 1000) + (
                0 if command.endswith("AT") else now_ms
            )
    for key in created_keys:
        ttl_ms = expires_at.get(key, -math.inf) - _to_epoch_millis(as_of)
        yield (
            *key,
            *(
                (-2, -2)
                if ttl_ms <= 0
                else (
                    (-1, -1) if ttl_ms == math.inf else (ttl_ms, (ttl_ms + 500) // 1000)
                )
            ),
        )


def kv_trace_renames(data_dir):
    store = {}
    for row in read_distinct_sorted_rows(data_dir, "kv_commands"):
        key, command, target = (row["db"], row["key_name"]), row["command"], None
        if command == "SET":
            store[key] = (row["text_value"], row["seq"], 0)
        elif command == "DEL":
            store.pop(key, None)
        elif command in ("RENAME", "RENAMENX") and row["new_key"] is not None:
            target = (row["db"], row["new_key"])
        elif command == "MOVE" and row["amount"] in range(16):
            target = (row["amount"], row["key_name"])
        if (
            target not in (None, key)
            and key in store
            and (command == "RENAME" or target not in store)
        ):
            value, origin_seq, move_count = store.pop(key)
            store[target] = (value, origin_seq, move_count + 1)
    return [(*key, *entry) for key, entry in store.items()]


def zset_live_scores(data_dir):
    sorted_sets = {}
    for row in read_distinct_sorted_rows(data_dir, "kv_commands"):
        scores, member, score = (
            sorted_sets.setdefault((row["db"], row["key_name"]), {}),
            row["member_name"],
            row["score"],
        )
        if row["command"] == "DEL":
            scores.clear()
        elif row["command"] == "ZREM":
            scores.pop(member, None)
        elif (
            row["command"] in ("ZADD", "ZINCRBY")
            and None not in (member, score)
            and math.isfinite(score)
        ):
            scores[member] = score + (
                scores.get(member, 0) if row["command"] == "ZINCRBY" else 0
            )
    return [
        (*key, member, score)
        for key, scores in sorted_sets.items()
        for member, score in scores.items()
    ]


MODELS = (kv_ttl, kv_trace_renames, zset_live_scores)

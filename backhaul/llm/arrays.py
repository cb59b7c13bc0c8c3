"""Ragged arrays stored as a flat numpy array plus offsets. Sequence `i` is `data[offsets[i] : offsets[i + 1]]`."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets into a flat array."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def get_sequence_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def gather(offsets: np.ndarray, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat element positions of the sequences at `indices`, and their offsets within the result."""
    lengths = offsets[indices + 1] - offsets[indices]
    new_offsets = lengths_to_offsets(lengths)
    return (
        np.arange(new_offsets[-1])
        + np.repeat(offsets[indices] - new_offsets[:-1], lengths),
        new_offsets,
    )


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def is_duplicate(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of a key after its first."""
    # Dictionary codes are assigned in order of first appearance.
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return ~changes(np.maximum.accumulate(codes))


def find_run_starts(is_run_start: np.ndarray) -> np.ndarray:
    """For each position, return the nearest index at or before it where `is_run_start` is true."""
    return np.maximum.accumulate(
        np.where(is_run_start, np.arange(len(is_run_start)), 0)
    )


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return values[changes(values)]


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array, and each value's offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, strings.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one sequence of `data`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten numeric lists into values and offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_list_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence of `data`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), data)


def to_code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten strings into Unicode code points and offsets."""
    joined = flatten_bytes(strings)[0].tobytes().decode()
    return np.frombuffer(joined.encode("utf-32-le"), "<u4"), lengths_to_offsets(
        pc.utf8_length(strings).to_numpy()
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, dictionary-encoded so that expensive work runs once per distinct word."""

    distinct: pa.Array
    index: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace. `index` holds each text's words as indices into `distinct`."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = word_lists.flatten().dictionary_encode()
        indices = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[indices]
        return cls(
            encoded.dictionary,
            indices[is_word],
            lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()],
        )

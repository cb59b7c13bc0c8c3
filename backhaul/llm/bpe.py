"""Byte-level byte-pair encoding (BPE) and decoding, with merge rounds vectorized in numpy.

The symbols of all distinct words in a batch are stored in one flat array. Each round looks up the rank of every new
adjacent pair by binary search over the sorted pair keys, and merges the lowest-ranked pair of every word at once.
"""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backhaul.llm import arrays
from backhaul.llm.batches import add_columns, text_of

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# The pre-tokenization pattern that byte-level vocabularies are trained with. Merges never cross word boundaries.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_NO_MERGE = np.iinfo(np.int32).max


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its character in a vocabulary file: itself if visible, else the next unused from U+0100."""
    placeholders = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 0x20 else next(placeholders)
        for byte in range(256)
    ]


def _build_pretokenizer(text: str) -> Callable[[str], list[str]]:
    """Build a `WORD_PATTERN` splitter that treats characters of `text` newer than Arrow's Unicode version as symbols.

    The `regex` package adopts new letters and digits sooner than Arrow and the `tokenizers` library do.
    """
    alnum_chars = pa.array(
        regex.findall(r"[\p{L}\p{N}]", "".join(sorted(set(text)))), pa.string()
    )
    unknown_chars = "".join(
        alnum_chars.filter(pc.invert(pc.utf8_is_printable(alnum_chars))).to_pylist()
    )
    pattern = (
        regex.sub(r"\\p\{.\}", rf"[\g<0>--[{unknown_chars}]]", WORD_PATTERN)
        if unknown_chars
        else WORD_PATTERN
    )
    return regex.compile(pattern, regex.VERSION1).findall


def _validate_byte_level_bpe(spec: dict) -> None:
    model = spec["model"]
    pretokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    options = {
        "a model other than BPE": model.get("type") != "BPE",
        "a normalizer": spec.get("normalizer"),
        "its own word splitting": pretokenizer.get("type") != "ByteLevel"
        or not pretokenizer.get("use_regex", True),
        "a prefix space": pretokenizer.get("add_prefix_space"),
        "word affixes": model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix"),
        "skipped merges": model.get("dropout") or model.get("ignore_merges"),
        "added tokens that depend on their surroundings": any(
            token.get(flag)
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ),
        "added tokens with spaces": any(
            " " in token["content"] for token in added_tokens
        ),
    }
    if unsupported := [name for name, used in options.items() if used]:
        raise ValueError(
            f"Only plain byte-level BPE is supported, but the vocabulary has {', '.join(unsupported)}"
        )


@dataclass(frozen=True)
class MergeTable:
    """Lookup table of BPE merge rules. A pair's key is `left * width + right`, and `results` is indexed by rank."""

    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray
    width: int
    longest_token: int

    @classmethod
    def of(cls, merges: list[tuple[str, str]], vocab: dict[str, int]) -> "MergeTable":
        triples = np.array(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merges
            ],
            np.int64,
        )
        left, right, merged_ids = triples.reshape(-1, 3).T
        vocab_size = max(vocab.values()) + 1
        rank = np.arange(len(merges))
        creation_rank = np.full(vocab_size, -1)
        np.maximum.at(creation_rank, merged_ids, rank)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= rank).any():
            raise ValueError(
                "A merge comes before one that makes its parts, so merges cannot be applied in rounds"
            )
        keys = left * vocab_size + right
        order = np.argsort(keys)
        # Append a sentinel greater than every pair key, so binary search always returns a valid index.
        keys = np.append(keys[order], vocab_size * vocab_size)
        ranks = np.append(order, _NO_MERGE).astype(np.int32)
        return cls(
            keys, ranks, merged_ids.astype(np.int32), vocab_size, max(map(len, vocab))
        )

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the rank of merging the symbol at each given position with the next symbol in the same word."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        keys = (
            symbols[positions].astype(np.int64) * self.width + symbols[next_positions]
        )
        pairs = pa.array(keys).dictionary_encode()
        distinct_keys = pairs.dictionary.to_numpy()
        slots = np.searchsorted(self.keys, distinct_keys)
        ranks = np.where(
            self.keys[slots] == distinct_keys, self.ranks[slots], _NO_MERGE
        ).take(pairs.indices.to_numpy())
        ranks[
            (word_ids[positions] != word_ids[next_positions])
            | (next_positions == positions)
        ] = _NO_MERGE
        return ranks

    def _due(self, ranks: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the positions to merge this round: each word's lowest-ranked pairs, leftmost where they overlap.

        A merge cannot affect symbols further away than the longest token, so very long words are split into blocks
        of that length. A pair only has to rank lowest in its own and the two adjacent blocks, which keeps the number
        of rounds from growing with word length.
        """
        is_block_start = arrays.changes(word_ids)
        is_block_start[:: self.longest_token] = True
        starts = np.flatnonzero(is_block_start)
        block_min = np.minimum.reduceat(ranks, starts)
        is_same_word = word_ids[starts[1:]] == word_ids[starts[:-1]]
        window_min = block_min.copy()
        np.minimum(
            window_min[1:], block_min[:-1], out=window_min[1:], where=is_same_word
        )
        np.minimum(
            window_min[:-1], block_min[1:], out=window_min[:-1], where=is_same_word
        )
        window_min[window_min == _NO_MERGE] = -1
        candidates = np.flatnonzero(
            ranks == np.repeat(window_min, np.diff(starts, append=len(ranks)))
        )
        # In a run of identical overlapping pairs, merge every other pair, and only once the first is a candidate.
        run_starts = candidates[
            arrays.find_run_starts(
                arrays.changes(candidates - np.arange(len(candidates)))
            )
        ]
        return candidates[
            ((candidates - run_starts) & 1 == 0)
            & (ranks[run_starts - 1] != ranks[run_starts])
        ]

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges until no word has a mergeable pair. Return the token ids and per-word offsets."""
        word_ids = arrays.get_sequence_indices(offsets).astype(np.int32)
        ranks = self._pair_ranks(symbols, word_ids, np.arange(len(symbols)))
        finished_symbols = [symbols[:0]]
        finished_word_ids = [word_ids[:0]]
        while len(symbols):
            merge_positions = self._due(ranks, word_ids)
            is_active = np.zeros(len(offsets), bool)
            is_active[word_ids[merge_positions]] = True
            keep_mask = is_active.take(word_ids)
            finished = np.flatnonzero(~keep_mask)
            finished_symbols.append(symbols[finished])
            finished_word_ids.append(word_ids[finished])

            merged_ids = self.results[ranks[merge_positions]]
            ranks[merge_positions], keep_mask[merge_positions + 1] = -1, False
            remaining = np.flatnonzero(keep_mask)
            symbols = symbols[remaining]
            word_ids = word_ids[remaining]
            ranks = ranks[remaining]
            new_positions = np.flatnonzero(ranks < 0)
            symbols[new_positions] = merged_ids
            stale_positions = np.concatenate(
                (np.maximum(new_positions - 1, 0), new_positions)
            )
            ranks[stale_positions] = self._pair_ranks(
                symbols, word_ids, stale_positions
            )
        word_ids = np.concatenate(finished_word_ids)
        tokens = np.concatenate(finished_symbols)[np.argsort(word_ids, kind="stable")]
        return tokens, arrays.lengths_to_offsets(
            np.bincount(word_ids, minlength=len(offsets) - 1)
        )


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary: the id of each byte, the merges, each id's bytes, and the added tokens."""

    byte_ids: np.ndarray
    merges: MergeTable
    spellings: pa.Array
    added: dict[str, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a vocabulary from a `tokenizers` JSON file. Defaults to `byte_bpe_50k.json` in `$TOKENIZER_DIR`."""
        vocab_file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        spec = json.loads(vocab_file.read_text(encoding="utf-8"))
        _validate_byte_level_bpe(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        added_tokens = {
            token["content"]: token["id"] for token in spec.get("added_tokens", [])
        }
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]

        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        token_bytes = [b""] * (max((vocab | added_tokens).values()) + 1)
        for token, token_id in (vocab | added_tokens).items():
            token_bytes[token_id] = (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
        byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        return cls(
            byte_ids,
            MergeTable.of(merges, vocab | added_tokens),
            pa.array(token_bytes, pa.large_binary()),
            added_tokens,
        )

    def _phrases(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at word boundaries detectable from two bytes. Return the phrases and per-text offsets.

        Splits occur before a space that starts a word, and between an ASCII letter and an ASCII non-letter. Most
        phrases repeat, so they are dictionary-encoded and only the distinct ones are pre-tokenized and merged.
        """
        data, offsets = arrays.flatten_bytes(texts)
        added_tokens = [token.encode() for token in self.added]
        starts_word = np.arange(256) > 0x20
        ends_letter_run = ~_IS_LETTER & (np.arange(256) < 0x80)
        starts_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        ends_letter_run[[byte for token in added_tokens for byte in token[1:]]] = False
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = starts_word[data[spaces + 1]]
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= _IS_LETTER.take(data[:-1]) & ends_letter_run.take(data[1:])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return arrays.to_binary_array(
            data, boundaries
        ).dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _words(self, phrases: list[str]) -> list[list[str]]:
        """Pre-tokenize each phrase into words, treating each added token as a single word."""
        joined = "".join(phrases)
        pretokenize = _build_pretokenizer(joined)
        present_tokens = sorted(
            (token for token in self.added if token in joined), key=len, reverse=True
        )
        if not present_tokens:
            return list(map(pretokenize, phrases))
        split = regex.compile(f"({'|'.join(map(regex.escape, present_tokens))})").split
        return [
            [
                word
                for part in split(phrase)
                for word in ([part] if part in self.added else pretokenize(part))
            ]
            for phrase in phrases
        ]

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's initial symbols and offsets: one symbol per byte, or a single id for an added token."""
        data, offsets = arrays.flatten_bytes(words)
        symbols = self.byte_ids[data]
        keep_mask = np.ones(len(data), bool)
        is_added = pc.is_in(words, pa.array(list(self.added), words.type)).to_numpy(
            zero_copy_only=False
        )
        for word_id in np.flatnonzero(is_added):
            symbols[offsets[word_id]] = self.added[words[word_id].as_py()]
            keep_mask[offsets[word_id] + 1 : offsets[word_id + 1]] = False
        return symbols[keep_mask], arrays.lengths_to_offsets(keep_mask)[offsets]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        phrases, text_offsets = self._phrases(texts)
        distinct = phrases.dictionary.cast(pa.large_string())
        is_single_word = pc.match_substring_regex(distinct, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        for token in self.added:
            is_single_word &= ~pc.match_substring(distinct, token).to_numpy(
                zero_copy_only=False
            )
        single_words = distinct.filter(is_single_word)
        split_phrases = pa.array(
            self._words(distinct.filter(~is_single_word).to_pylist()),
            pa.list_(pa.large_string()),
        )
        words = pa.concat_arrays(
            [
                arrays.to_list_array(single_words, np.arange(len(single_words) + 1)),
                split_phrases,
            ]
        )
        tokens, word_offsets = self.merges.apply(*self._symbols(words.flatten()))

        positions = (
            np.where(
                is_single_word,
                np.cumsum(is_single_word),
                len(single_words) + np.cumsum(~is_single_word),
            )
            - 1
        )
        phrase_tokens = arrays.to_list_array(
            tokens, word_offsets[words.offsets.to_numpy()]
        )
        phrase_tokens = phrase_tokens.take(positions[phrases.indices.to_numpy()])
        return arrays.to_list_array(
            phrase_tokens.values, phrase_tokens.offsets.to_numpy()[text_offsets]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each list of in-vocabulary token ids to text. Invalid UTF-8 becomes U+FFFD."""
        ids, offsets = arrays.flatten_lists(token_ids)
        data, token_offsets = arrays.flatten_bytes(self.spellings.take(ids))
        contents = arrays.to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text into a `token_ids` column, without truncation, padding or BOS/EOS tokens.

    Null or empty text yields an empty list. Added tokens map directly to their ids. Where identical pairs overlap,
    the leftmost is merged. Duplicate rows get identical results, empty input gives empty output, and there is no shuffle.
    """
    return add_columns(
        docs,
        text_of(text_col),
        "token_ids array<int>",
        lambda texts: [vocabulary.encode(texts)],
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a `decoded` column. Null lists are treated as empty; null or unknown ids are skipped."""
    valid_ids = F.filter(
        ids_col, lambda token_id: token_id.between(0, len(vocabulary.spellings) - 1)
    )
    return add_columns(
        df, valid_ids, "decoded string", lambda ids: [vocabulary.decode(ids)]
    )


def pack_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, *, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text as `encode` does and decode the result, in a single UDF pass.

    Adds `packed_ids`, the token ids as little-endian unsigned 32-bit integers (the training shard format),
    and `decoded`, the text decoded from those ids.
    """

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        token_ids = vocabulary.encode(texts)
        ids, offsets = arrays.flatten_lists(token_ids)
        return arrays.to_binary_array(ids.astype("<u4"), offsets), vocabulary.decode(
            token_ids
        )

    return add_columns(
        docs, text_of(text_col), "packed_ids binary, decoded string", round_trip
    )

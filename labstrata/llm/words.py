"""Cutting and hashing the texts of one Arrow batch, inside a task."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

# Texts are worked on about so many bytes at a time, which bounds a task's memory and suits the caches.
CHUNK_BYTES = 512 << 10

SPACE = ord(" ")

_BYTES = bytes(range(256))
_WHITESPACE = string.whitespace.encode()
_ASCII_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Ways to cut UTF-8 into words, as byte translations that turn every separator into a space.
CASE_PRESERVING_TABLE = bytes(SPACE if byte in _WHITESPACE else byte for byte in _BYTES)
LOWERCASE_TABLE = CASE_PRESERVING_TABLE.lower()
ALPHANUMERIC_TABLE = bytes(
    SPACE if byte in _ASCII_NON_ALPHANUMERIC else byte for byte in _BYTES
).lower()

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """The words of some texts, numbered through and laid end to end with a space after each.

    Attributes:
        data: the words and their spaces.
        starts: word i and its space are `data[starts[i]:starts[i + 1]]`.
        bounds: text t holds the words from `bounds[t]` up to `bounds[t + 1]`; a null text none.
        owners: the text that each word is in.
        offsets: where each word begins in its own text, in bytes.
    """

    def __init__(self, texts: pa.Array, alphabet: bytes):
        raw = encode_utf8(texts)
        edges = sizes_to_offsets(np.array([len(text) + 1 for text in raw], np.int64))
        letters = np.frombuffer(b" ".join([*raw, b""]).translate(alphabet), np.uint8)
        in_word = letters != SPACE
        after_word = np.roll(in_word, 1)
        origins = np.flatnonzero(in_word & ~after_word)
        letters = letters[in_word | after_word]
        self.data = letters.tobytes()
        self.starts = np.append(0, np.flatnonzero(letters == SPACE) + 1)
        self.bounds = np.searchsorted(origins, edges)
        self.owners = np.repeat(np.arange(len(raw)), self.counts)
        self.offsets = origins - edges[self.owners]

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def room(self) -> np.ndarray:
        """For each word, the number of words from it to the end of its text."""
        return self.bounds[self.owners + 1] - np.arange(len(self.owners))

    def phrases(self, first: np.ndarray, end: np.ndarray) -> list[bytes]:
        """The runs of words from each `first` up to its `end`, joined by single spaces."""
        data, starts = self.data, self.starts[first]
        stops = np.maximum(self.starts[end] - 1, starts)
        return [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, taken eight bytes at a time."""
        eights = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1

        def piece(at: np.ndarray, left: np.ndarray) -> np.ndarray:
            return mix64(
                (eights[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)])
                + left.astype(np.uint64) * _GOLDEN_RATIO_64
            )

        hashes = piece(starts, lengths)
        word, step = expand_group_indices((lengths - 1) // 8)
        done = 8 * (step + 1)
        np.add.at(hashes, word, piece(starts[word] + done, lengths[word] - done))
        return hashes


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """The bytes of each text; none for null."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def decode_code_points(data: bytes) -> np.ndarray:
    """The characters of UTF-8 text as numbers."""
    return np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values = (values ^ values >> 27) * _MIX_MULTIPLIERS[1]
    return values ^ values >> 31


def ngram_hashes(symbols: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """For n from 1 to `longest`, a hash of the n symbols that start at each position.

    The leading bits are the best mixed. An n-gram that runs over the end is the caller's to skip.
    """
    hashes = np.ones(len(symbols), np.uint64)
    padded = np.append(symbols, np.zeros(longest, np.uint64))
    for length in range(longest):
        hashes = (hashes + padded[length : length + len(symbols)]) * _GOLDEN_RATIO_64
        yield length + 1, hashes


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The leading bits of hashes, as indices into a table."""
    return (hashes >> 64 - bits).view(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where groups of these sizes begin when they are laid end to end, and where the last one ends."""
    return np.append(0, np.cumsum(sizes))


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of groups of these sizes, its group and its place in the group."""
    groups = np.repeat(np.arange(len(sizes)), sizes)
    return groups, np.arange(len(groups)) - sizes_to_offsets(sizes)[groups]


def to_list_array(
    owners: np.ndarray, values: np.ndarray | pa.Array, rows: int
) -> pa.Array:
    """One list per row, from values that are ordered by the row that owns them."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(rows + 1)), values
    )


def slice_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Cut rows of these sizes into runs that exceed the budget by less than their last row."""
    cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // budget)) + 1
    return [
        slice(start, stop) for start, stop in pairwise([0, *cuts.tolist(), len(sizes)])
    ]


def chunk_slices(texts: pa.Array | pa.ChunkedArray) -> list[slice]:
    """Runs of whole texts of about CHUNK_BYTES."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES)


def release_memory() -> None:
    """Hand freed memory back to the system, as a Python worker outlives its tasks and would keep it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    function: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *more: Column
) -> Column:
    """A column computed by a function of Arrow arrays, which gets the texts chunk by chunk.

    Bytes that are no valid UTF-8 reach the function as replacement characters.
    """

    def by_chunk(*columns: pa.Array) -> pa.Array:
        results = [
            function(*(column[part] for column in columns))
            for part in chunk_slices(columns[0])
        ]
        release_memory()
        return pa.concat_arrays(results)

    return arrow_udf(by_chunk, result_type)(make_valid_utf8(text), *more)

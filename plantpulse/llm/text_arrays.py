"""Word boundaries and rolling hashes over whole Arrow text columns at once.

Texts are read as UTF-8 bytes in blocks of a quarter megabyte; a text longer than
a block is a block of its own, so memory follows the longest text. Hashes are
64 bits wide and depend on the bytes alone, not on the block or the machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plantpulse.session import run_dir

BLOCK_BYTES = 1 << 18
BASE = 0x9E3779B97F4A7C15
U = np.uint64

#: Bytes of words split at white space: all but space, tab, line breaks.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_powers = [np.ones(1, U), np.ones(1, U)]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finaliser)."""
    h = (h ^ (h >> U(30))) * U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> U(27))) * U(0x94D049BB133111EB)
    return h ^ (h >> U(31))


EXACT_CODES = mixed(np.arange(1, 257, dtype=U))
#: The same code for a capital ASCII letter and its small form.
FOLDED_CODES = EXACT_CODES.copy()
FOLDED_CODES[0x41:0x5B] = EXACT_CODES[0x61:0x7B]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0..n modulo 2**64, and their inverses."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((BASE, pow(BASE, -1, 2**64))):
            steps = np.full(n + 1, base, U)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=U)
    return _powers[0], _powers[1]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, row offsets into them); null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, column.offset * 8)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def running_hash(data: np.ndarray, codes: np.ndarray = EXACT_CODES) -> np.ndarray:
    """Sums from which `span_hash` gets the hash of any span of `data`."""
    sums = np.zeros(len(data) + 1, U)
    np.cumsum(codes[data] * powers(len(data))[0][: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end)."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts] + (ends - starts).astype(U))


def find_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each row the number of words before it."""
    inside = word_bytes[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    first[heads], last[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of each `width` consecutive word hashes."""
    n = max(0, len(words) - width + 1)
    total = np.full(n, width, U)
    for k in range(width):
        total = total * U(BASE) + words[k : k + n]
    return mixed(total)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, least_bytes: int = 8 * BLOCK_BYTES) -> Iterator[pa.Table]:
    """Join batches sorted by `key` into tables of one or more complete groups."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size < least_bytes:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table[key].to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
            size = sum(b.nbytes for b in held)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as a table in the cluster's shared folder and read it back.

    Cuts the lineage: later steps survive lost executors without recomputing.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it as long as `df` has a column of that name."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name

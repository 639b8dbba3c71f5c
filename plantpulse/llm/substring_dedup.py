"""Find and remove passages of at least `least` bytes that occur more than once in a corpus.

Every passage of `least` bytes contains one anchor: the short string in it with
the smallest hash, which depends on the passage alone. Neighbouring passages
with the same anchor form a run, and equal passages lie in runs of equal
anchors, wherever they occur. Runs whose whole text is repeated are settled by
a hash of it; only runs at the edges of repeated text are compared byte by
byte: in suffix order, the previous and the next suffix that start earlier give
each suffix its longest earlier match.

An anchor near the edge of a very frequent text has a run of its own in every
document. Runs of such anchors are taken apart: their passages are dealt by a
hash of all their bytes, so that equal ones meet and no task holds all runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.previous_factors import longest_previous_factors
from plantpulse.llm.text_arrays import EXACT_CODES, U, mixed, running_hash, saved, span_hash, text_blocks, whole_groups

#: Bytes of text in which repeated runs are settled before the shuffle; longer texts are read in parts.
RUN_BLOCK_BYTES = 2 << 20
#: Bytes of an anchor.
ANCHOR = 32
#: Passages of one anchor that are compared in one place, at most; also those hashed at a time.
GROUP_PASSAGES = 1 << 18
#: Byte codes for a second hash, independent of the first.
SECOND_CODES = mixed(EXACT_CODES)
RUN_SCHEMA = "anchor long, content long, row_key long, low int, high int, copies int, first boolean"
#: A run with its bytes, or passages without: `copies` of one passage, or 0 for passages known to be repeated.
PIECE_SCHEMA = "anchor long, content long, row_key long, low int, high int, copies int, bytes binary"


def find_runs(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, ...]:
    """(anchor, content, row, low, high): passages start from low to high, the last included, relative to their row."""
    sums = running_hash(data)
    at = np.arange(max(0, len(data) - ANCHOR + 1))
    anchors = span_hash(sums, at, at + ANCHOR)
    best = (anchors & U(0xFFFFFFFF00000000)) | at.astype(U)  # the first of equal ones
    window, span = least - ANCHOR + 1, 1
    while span * 2 <= window:
        best = np.minimum(best[:-span], best[span:])
        span *= 2
    if window > span:
        best = np.minimum(best[: len(best) - (window - span)], best[window - span :])
    best = (best & U(0xFFFFFFFF)).astype(np.int64)
    sizes = np.diff(offsets)
    fits = np.zeros(len(best) + 1, np.int64)
    rows = np.flatnonzero(sizes >= least)
    fits[offsets[rows]] += 1
    np.subtract.at(fits, offsets[rows + 1] - least + 1, 1)
    inside = np.cumsum(fits)[:-1] > 0
    changed = np.concatenate(([True], best[1:] != best[:-1]))
    starts_row = np.zeros(len(best), bool)
    starts_row[offsets[rows]] = True
    low = np.flatnonzero(inside & (changed | starts_row))
    ends = np.ones(len(best), bool)
    ends[:-1] = changed[1:] | starts_row[1:] | ~inside[1:]
    high = np.flatnonzero(inside & ends)
    row = np.searchsorted(offsets, low, "right") - 1
    return anchors[best[low]], span_hash(sums, low, high + least), row, low - offsets[row], high - offsets[row]


def text_parts(column: pa.Array, least: int, part_bytes: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, bytes of it left out before, bytes, row offsets): every passage lies in one part."""
    for first, _, data, offsets in text_blocks(column, part_bytes):
        if len(data) <= part_bytes:
            yield first, 0, data, offsets
            continue
        for start in range(0, len(data) - least + 1, part_bytes):
            part = data[start : start + part_bytes + least - 1]
            yield first, start, part, np.array([0, len(part)])


def _runs(least: int, part_bytes: int = RUN_BLOCK_BYTES):
    """Runs of each text. Runs repeated within a block are sent once with their number; the others are settled already and joined where they touch."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row_key").to_numpy()
            for first, skipped, data, offsets in text_parts(batch.column("text"), least, part_bytes):
                if len(data) < least:
                    continue
                runs = find_runs(data, offsets, least)
                order = np.lexsort((runs[3], keys[first + runs[2]]))  # so that the run sent is the first one
                anchor, content, row, low, high = (x[order] for x in runs)
                _, head, place, count = np.unique(anchor ^ mixed(content), return_index=True, return_inverse=True, return_counts=True)
                is_head = np.zeros(len(low), bool)
                is_head[head] = True
                begins = np.ones(len(low), bool)
                begins[1:] = is_head[1:] | is_head[:-1] | (row[1:] != row[:-1]) | (low[1:] != high[:-1] + 1)
                begin = np.flatnonzero(begins)
                high = high[np.append(begin[1:], len(low))[: len(begin)] - 1] + skipped
                copies = np.where(is_head, count[place], 2)[begin]
                anchor, content, row, low, is_head = anchor[begin], content[begin], row[begin], low[begin] + skipped, is_head[begin]
                # a settled run gets an anchor of its own, so that those of a frequent passage are dealt evenly
                own = mixed(keys[first + row].view(U) + low.astype(U))
                yield pa.record_batch(
                    [np.where(is_head, anchor, own).view(np.int64), content.view(np.int64), keys[first + row], low.astype(np.int32), high.astype(np.int32), copies.astype(np.int32), is_head],
                    names=["anchor", "content", "row_key", "low", "high", "copies", "first"],
                )

    return run


def _pieces(*columns: Iterable) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=["anchor", "content", "row_key", "low", "high", "copies", "bytes"])


def passage_places(sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(run, start in the run) of every passage in runs of these sizes."""
    counts = sizes - least + 1
    owner = np.repeat(np.arange(len(sizes)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)


def take_apart(runs: list[tuple[int, int, bytes]], least: int) -> pa.RecordBatch:
    """Pieces for the passages of (row_key, low, bytes): each distinct one once, and stretches of those that came before."""
    runs = sorted(runs)  # so that the passage sent is the first one
    data = np.frombuffer(b"".join(r[2] for r in runs), np.uint8)
    sizes = np.array([len(r[2]) for r in runs])
    owner, within = passage_places(sizes, least)
    starts = (np.cumsum(sizes) - sizes)[owner] + within
    one, two = (span_hash(running_hash(data, codes), starts, starts + least) for codes in (EXACT_CODES, SECOND_CODES))
    keys, at = np.array([r[0] for r in runs], np.int64)[owner], np.array([r[1] for r in runs])[owner] + within
    _, head, count = np.unique(one ^ mixed(two), return_index=True, return_counts=True)
    known = np.ones(len(at), bool)
    known[head] = False
    again = np.flatnonzero(known)
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(again)), bool), (np.diff(again) > 1) | (np.diff(owner[again]) > 0))))
    low, high = again[new], again[np.append(new[1:], len(again))[: len(new)] - 1]
    own = mixed(keys[low].view(U) + at[low].astype(U))  # dealt evenly
    columns = [(one[head], own), (two[head], own), (keys[head], keys[low]), (at[head], at[low]), (at[head], at[high]), (count, np.zeros(len(low), int))]
    joined = [np.concatenate(c) for c in columns]
    return _pieces(joined[0].view(np.int64), joined[1].view(np.int64), *joined[2:], [None] * len(joined[0]))


def _cut_out(least: int):
    """The bytes of the runs that are to be compared; passages of the runs that are to be taken apart."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart, held = [], 0
        for batch in batches:
            for key, text, runs in zip(batch.column("row_key").to_pylist(), batch.column("text"), batch.column("runs").to_pylist()):
                data = text.as_py().encode()
                whole = [r for r in runs if not r["apart"]]
                if whole:
                    n = len(whole)
                    yield _pieces([r["anchor"] for r in whole], [0] * n, [key] * n, [r["low"] for r in whole], [r["high"] for r in whole], [1] * n, [data[r["low"] : r["high"] + least] for r in whole])
                for r in runs:
                    if r["apart"]:
                        apart.append((key, r["low"], data[r["low"] : r["high"] + least]))
                        held += r["high"] - r["low"] + 1
                        if held >= GROUP_PASSAGES:
                            yield take_apart(apart, least)
                            apart, held = [], 0
        if apart:
            yield take_apart(apart, least)

    return run


def repeated_ranks(data: np.ndarray, starts: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(places in `starts` of the passages that may occur there twice, their ranks in byte order); equal passages share a rank."""
    sums = running_hash(data)
    hashes = span_hash(sums, starts, starts + least)
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    often = np.sort(order[np.concatenate((same, [False])) | np.concatenate(([False], same))])  # others match nothing
    ranks = np.zeros(len(often), np.int64)
    if len(often):
        words = np.lib.stride_tricks.sliding_window_view(data, 8)
        steps = [*range(0, least - 7, 8), *([least - 8] if least % 8 else [])]
        columns = [np.ascontiguousarray(words[starts[often] + k]).view(">u8")[:, 0] for k in steps]
        order = np.lexsort(columns[::-1])
        ranks[order[1:]] = np.cumsum(np.any([c[order][1:] != c[order][:-1] for c in columns], axis=0))
    return often, ranks


def repeated_passages(data: np.ndarray, starts: np.ndarray, owner: np.ndarray, least: int, keep_first: bool) -> np.ndarray:
    """Which of the passages at `starts` occur earlier among them, or anywhere else unless `keep_first`.

    The text is read as the sequence of its passages. One that occurs once ends
    every match, so matches are sought within the stretches of the others.
    """
    often, ranks = repeated_ranks(data, starts, least)
    breaks = np.flatnonzero((np.diff(often) > 1) | (np.diff(owner[often]) > 0)) + 1
    bounds = np.concatenate(([0], breaks, [len(often)]))
    length, source = longest_previous_factors(ranks, np.repeat(bounds[1:], np.diff(bounds)))
    repeated = np.zeros(len(starts), bool)
    repeated[often[length > 0]] = True
    if not keep_first:
        repeated[often[source[length > 0]]] = True  # the second of equal passages has no match but the first
    return repeated


def compare_runs(table: pa.Table, least: int, keep_first: bool) -> tuple[np.ndarray, ...]:
    """(row_key, start, end) of the repeated stretches in runs with their bytes."""
    column = table["bytes"].combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    owner, within = passage_places(np.diff(offsets), least)
    at = np.flatnonzero(repeated_passages(data, offsets[owner] - offsets[0] + within, owner, least, keep_first))
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(at)), bool), (np.diff(at) > 1) | (np.diff(owner[at]) > 0))))
    last = np.append(new[1:], len(at))[: len(new)] - 1
    low = table["low"].to_numpy()[owner[at[new]]]
    return table["row_key"].to_numpy()[owner[at[new]]], low + within[at[new]], low + within[at[last]] + least


def compare_passages(table: pa.Table, least: int, keep_first: bool) -> tuple[np.ndarray, ...]:
    """(row_key, start, end) of the repeated ones among passages without their bytes."""
    anchor, content, key, low, high, copies = (table[c].to_numpy() for c in ("anchor", "content", "row_key", "low", "high", "copies"))
    leads = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])))
    total = np.add.reduceat(copies, np.flatnonzero(leads))[np.cumsum(leads) - 1]
    repeated = (copies == 0) | (~leads if keep_first else total > 1)
    return key[repeated], low[repeated], high[repeated] + least


def _compare(least: int, keep_first: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "anchor"):
            bare = pc.is_null(table["bytes"])
            for part, compare in ((table.filter(pc.invert(bare)), compare_runs), (table.filter(bare), compare_passages)):
                if len(part):
                    key, start, end = compare(part, least, keep_first)
                    yield pa.record_batch([key, start.astype(np.int32), end.astype(np.int32)], names=["row_key", "start", "end"])

    return run


def pieces_to_compare(docs: DataFrame, seen: DataFrame, least: int) -> DataFrame:
    """What has to meet, by anchor, to find the repeated passages in runs that are not settled as a whole."""
    edges = seen.where("mixed and leads").groupBy("row_key").agg(F.collect_list(F.struct("anchor", "low", "high", "apart")).alias("runs"))
    return docs.join(edges, "row_key").mapInArrow(_cut_out(least), PIECE_SCHEMA)


def seen_runs(docs: DataFrame, least: int, keep_first: bool, group_passages: int = GROUP_PASSAGES) -> DataFrame:
    """Runs that are settled, and one of each content where an anchor has several; `apart` if these are too many to meet."""
    runs = docs.mapInArrow(_runs(least), RUN_SCHEMA)
    seen = runs.selectExpr(
        "*", "min(content) over (partition by anchor) <> max(content) over (partition by anchor) as mixed",
        f"sum(high - low + 1) over (partition by anchor) > {group_passages} as apart",
        "sum(copies) over (partition by anchor, content) as total", "row_number() over (partition by anchor, content order by row_key, low) = 1 as leads",
    )
    settled = "not first or not leads" if keep_first else "total > 1"
    return seen.selectExpr("*", f"{settled} as settled").where("settled or (mixed and leads)")


def repeated_spans(docs: DataFrame, least: int = 200, keep_first: bool = True, group_passages: int = GROUP_PASSAGES) -> DataFrame:
    """(row_key, text) -> (row_key, start, end): byte spans made of passages that occur elsewhere.

    With `keep_first` the first occurrence of a passage, by row_key and
    position, is not reported; else all occurrences are. Spans may overlap.
    """
    seen = saved(seen_runs(docs, least, keep_first, group_passages), "repeated-runs")
    whole = seen.where("settled").selectExpr("row_key", "low as start", f"high + {least} as end")
    pieces = pieces_to_compare(docs, seen, least).repartition("anchor").sortWithinPartitions("anchor", "content", "row_key", "low")
    return whole.unionByName(pieces.mapInArrow(_compare(least, keep_first), "row_key long, start int, end int"))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = (text.as_py() or "").encode()
            merged: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                else:
                    merged.append([start, end])
            cuts = [0, *(x for span in merged for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
            done.append((len(data), len(data) - len(kept), len(merged), kept))
        columns = zip(*done) if done else [[]] * 4
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, least: int = 200, keep_first: bool = True) -> DataFrame:
    """(doc_id, text, ...) -> (doc_id, n_bytes, n_removed, n_spans, kept), one row per row.

    Texts are UTF-8 bytes; `kept` is what is left after every byte inside a
    repeated passage of `least` bytes is removed, which may split a character.
    With `keep_first` one occurrence of each passage stays. Passages do not
    cross documents. Null texts are empty. Rows equal in id and text are copies
    of each other like any others, except that with `keep_first` each keeps what
    the first of them keeps.
    """
    if least < 2 * ANCHOR:
        raise ValueError(f"passages must have {2 * ANCHOR} bytes at least")
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    spans = repeated_spans(docs.select("row_key", "text"), least, keep_first)
    spans = spans.groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return docs.join(spans, "row_key", "left").mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


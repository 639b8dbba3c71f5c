"""Exact Jaccard join of documents on word shingles, and the groups its links form.

Only sets that might be linked meet in a task. A pair at or above the threshold
differs in at most k shingles; with the shingles dealt into more than k parts by
hash, some parts are equal in both, and equal parts are the only hints needed.
A set with s parts that must be equal in any partner can spare its s - 1 most
common ones: the rarest of the equal parts is left on both sides. Passages that
many documents share thus give no hints. Inside a task the join uses relations between sets: sets close to a
pivot form a block, index lists hold blocks with the best position of a
shingle in them, whole blocks are skipped by position, size or because they
are already linked, and overlaps with a block's sets are derived from the
overlap with its pivot and the few shingles in which they differ from it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.llm.components import connected_components
from plantpulse.llm.hash_sets import hash_set, in_set
from plantpulse.llm.text_arrays import (
    FOLDED_CODES, NOT_SPACE, U, find_words, mixed, running_hash, saved, shingle_hashes, span_hash, text_blocks, unused_name, whole_groups,
)

#: Shingles of one group's slice; a group with more is dealt into slices, and every two of them are joined in a task.
SLICE_SHINGLES = 3 << 21
#: Parts may be empty in both sets of a pair, which is no hint. A set with too many empty parts is dealt anew, so many times at most.
DEALS = 8
#: Parts of neighbouring texts that are held in memory to send equal ones as one row.
HELD_PARTS = 1 << 18
#: Upper bits of a hash by which texts in some group are told from the others: a set of 2 MB.
TEXT_PLACES = 18


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for first, end, data, offsets in text_blocks(column):
        starts, ends, before = find_words(data, offsets, NOT_SPACE)
        words = span_hash(running_hash(data, FOLDED_CODES), starts, ends)
        shingles = shingle_hashes(words, width)
        for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
            if b - a >= width:
                yield np.unique(shingles[a : b - width + 1])
            else:
                yield shingle_hashes(words[a:b], b - a) if b > a else words[:0]


def set_key(shingles: np.ndarray) -> int:
    """A signed 64-bit key of a set; equal sets have equal keys."""
    return int(mixed(np.add.reduce(mixed(shingles ^ U(0x5851F42D4C957F2D)), keepdims=True) + U(len(shingles))).view(np.int64)[0])


def size_classes(size: int, percent: int) -> Iterator[tuple[int, int, int]]:
    """(class, parts, most shingles in which a partner differs) for each class in which a set of this size can meet partners."""
    low, number = 1, 0
    differing = lambda both_sizes: (100 - percent) * both_sizes // (100 + percent)
    while True:
        high = max(low + 1, int(np.ceil(low * (100 / percent) ** 2)))  # sizes low..high-1
        largest = min(high - 1, 100 * size // percent)
        if largest >= low and size < high:
            yield number, differing(2 * (high - 1)) + 1, differing(size + largest)
        if size < low:
            return
        low, number = high, number + 1


def part_keys(shingles: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, int]]:
    """For each deal of the set: a key for each part that is not empty, and how many of the most common parts it can spare."""
    for number, parts, differing in size_classes(len(shingles), percent):
        dealt = shingles
        for deal in range(DEALS):
            part = ((dealt >> U(32)) * U(parts)) >> U(32)
            heads = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
            equal = len(heads) - differing
            yield mixed(np.add.reduceat(mixed(dealt), heads) + mixed(part[heads] + U((number * DEALS + deal) << 32))), max(0, equal - 1)
            if equal > 0:
                break
            dealt = np.sort(mixed(shingles + U(deal + 1)))


def _by_part(deals: list[tuple[np.ndarray, int, int]]) -> pa.RecordBatch:
    """Deals (parts, set, spare) -> a row for each part: one set that has it, and a list of the others."""
    lengths = [len(parts) for parts, _, _ in deals]
    part = np.concatenate([parts for parts, _, _ in deals])
    order = np.argsort(part, kind="stable")
    part = part[order]
    owner = np.repeat(np.array([key for _, key, _ in deals], np.int64), lengths)[order]
    spare = np.repeat(np.array([spare for _, _, spare in deals], np.int32), lengths)[order]
    head = np.concatenate(([True], part[1:] != part[:-1]))
    others = pa.StructArray.from_arrays([owner[~head], spare[~head]], names=["set_key", "spare"])
    offsets = np.append(np.cumsum(~head)[head], (~head).sum()).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), others, mask=pa.array(offsets[1:] == offsets[:-1]))
    return pa.record_batch([part[head].view(np.int64), owner[head], spare[head], lists], names=["part", "set_key", "spare", "others"])


def _parts(width: int, percent: int):
    """Batches of texts -> the parts of their sets.

    Equal parts of neighbouring texts are one row, so that a part common to
    very many sets sends few rows.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        deals, held, size = [], set(), 0
        for batch in batches:
            for shingles in shingle_sets(batch.column("text"), width):
                if len(shingles) and (key := set_key(shingles)) not in held:
                    held.add(key)
                    for parts, spare in part_keys(shingles, percent):
                        deals.append((parts, key, spare))
                        size += len(parts)
                if size >= HELD_PARTS:
                    yield _by_part(deals)
                    deals, held, size = [], set(), 0
        if deals:
            yield _by_part(deals)

    return run


def _hints(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(set_key, part): sets that may be linked have a part in common.

    Parts of one set only go first. Of the others each set leaves out the most
    common ones that it can spare. Deals of a set that can spare equally many
    are ranked together, which leaves out fewer.
    """
    parts = docs.mapInArrow(_parts(width, percent), "part long, set_key long, spare int, others array<struct<set_key: long, spare: int>>")
    same, common_first = Window.partitionBy("part"), Window.partitionBy("set_key", "spare").orderBy(F.desc("n_sets"), "part")
    counted = parts.select(
        "*",
        F.sum(1 + F.coalesce(F.size("others"), F.lit(0))).over(same).alias("n_sets"),
        F.min("set_key").over(same).alias("least"),
        F.max("set_key").over(same).alias("most"),
    ).where("n_sets > 1 and (least <> most or others is not null)")
    owners = F.concat(F.array(F.struct("set_key", "spare")), F.coalesce("others", F.expr("cast(array() as array<struct<set_key: long, spare: int>>)")))
    owned = counted.select("part", "n_sets", F.explode(owners).alias("owner")).select("part", "n_sets", "owner.*").distinct()
    return owned.withColumn("rank", F.dense_rank().over(common_first)).where("rank > spare").select("set_key", "part")


def _describe(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), set_key(s)) if len(s) else (0, None) for s in shingle_sets(batch.column("text"), width)]
            columns = [batch.column("doc_id"), batch.column("row_key"), pa.array([n for n, _ in found], pa.int64()), pa.array([k for _, k in found], pa.int64())]
            yield pa.record_batch(columns, names=["doc_id", "row_key", "n_shingles", "set_key"])

    return run


def linked_groups(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """For each set the index of a set that stands for all those linked to it, directly or through others.

    `shingles` holds the sets one after another.
    """
    parent = np.arange(len(sizes))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return int(i)

    _, place, count = np.unique(shingles, return_inverse=True, return_counts=True)
    rank = np.empty(len(count), np.int32)
    rank[np.argsort(count, kind="stable")] = np.arange(len(count), dtype=np.int32)  # rare shingles first
    shared = int((count == 1).sum())  # ranks below: in one set only
    ordered = np.split(rank[place], np.cumsum(sizes)[:-1])
    present = np.zeros(len(count), bool)
    del place, count, rank
    for ids in ordered:
        ids.sort()
    index: dict[int, dict[int, int]] = {}
    blocks: dict[int, dict] = {}
    enough = lambda overlap, n, m: 100 * overlap >= percent * (n + m - overlap)

    for y in np.argsort(sizes, kind="stable").tolist():
        ids, n = ordered[y], int(sizes[y])
        present[ids] = True
        prefix = ids[: n - (percent * n + 99) // 100 + 1]
        seen, home = set(), y
        for i, token in enumerate(prefix.tolist()):
            if token < shared:
                continue
            for b, position in index.get(token, {}).items():
                block = blocks[b]
                least = -(-percent * (n + block["least"]) // (100 + percent))
                if b in seen or block["most"] * 100 < percent * n or min(n - i, block["most"] - position) < least or root(b) == root(y):
                    continue
                seen.add(b)
                overlap = int(np.count_nonzero(present[ordered[b]]))
                if enough(overlap, n, int(sizes[b])):
                    home = b
                elif block["members"]:
                    changes = np.concatenate(block["changes"])  # what each set has more than the pivot, then what it lacks
                    signs = np.concatenate(block["signs"])
                    heads = np.cumsum([0, *map(len, block["changes"][:-1])])
                    derived = overlap + np.add.reduceat(signs * present[changes], heads)
                    if not enough(derived, n, sizes[block["members"]]).any():
                        continue
                else:
                    continue
                parent[root(y)] = root(b)
        if home != y:
            pivot, block = ordered[home], blocks[home]
            lacks = pivot[~present[pivot]]
            present[pivot] = False
            more = ids[present[ids]]
            if len(more) + len(lacks):
                block["members"].append(y)
                block["changes"].append(np.concatenate([more, lacks]))
                block["signs"].append(np.repeat([1, -1], [len(more), len(lacks)]))
                block["most"], block["least"] = max(block["most"], n), min(block["least"], n)
        else:
            blocks[y] = {"members": [], "changes": [], "signs": [], "most": n, "least": n}
        present[ids] = False
        for i, token in enumerate(prefix.tolist()):
            if token >= shared:
                entry = index.setdefault(token, {})
                entry[home] = min(entry.get(home, i), i)
    return np.array([root(i) for i in range(len(sizes))], np.int64)


def _join(width: int, percent: int):
    """Batches of texts sorted by group -> (a, b): each set and the one that stands for its links."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            sets = {set_key(s): s for s in shingle_sets(table["text"].combine_chunks(), width)}
            keys, sizes = np.array(list(sets), np.int64), np.array([len(s) for s in sets.values()])
            shingles = np.concatenate(list(sets.values()))
            del sets
            tops = linked_groups(shingles, sizes, percent)
            yield pa.record_batch([keys, keys[tops]], names=["a", "b"])

    return run


def _classes(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The rows of `docs` as (doc_id, row_key, n_shingles, set_key), and (set_key, component, first) of the distinct sets.

    `component` is equal for all sets linked directly or through others;
    `first` is the set's row with the smallest doc_id, null ids last.
    """
    if not 70 <= percent <= 100:
        raise ValueError("percent must lie between 70 and 100")
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    described = saved(docs.mapInArrow(_describe(width), "doc_id long, row_key long, n_shingles long, set_key long"), "shingle-sets")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")).alias("first")
    sets = described.where("set_key is not null").groupBy("set_key").agg(first, F.max("n_shingles").alias("n_shingles"))
    coarse = connected_components(_hints(docs, width, percent).toDF("a", "b"))

    members = saved(coarse.withColumnRenamed("node", "set_key").join(sets, "set_key"), "group-members")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / SLICE_SHINGLES).alias("slices"))
    own = F.pmod(F.xxhash64("set_key"), "slices")
    dealt = (
        members.join(sizes, "component")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
        .select("first.row_key", F.xxhash64("component", F.least(own, "other"), F.greatest(own, "other")).alias("task"))
    )
    dealt = saved(dealt, "group-tasks")
    # texts outside all groups stay where they are; the list of the others grows with the corpus, so it is never broadcast
    needed = saved(hash_set(dealt.select(F.col("row_key").alias("hash")), TEXT_PLACES), "group-texts").scalar()
    texts = docs.select("row_key", "text").where(in_set(needed, F.col("row_key"), TEXT_PLACES)).join(dealt.hint("merge"), "row_key").select("task", "text")
    links = texts.repartition("task").sortWithinPartitions("task").mapInArrow(_join(width, percent), "a long, b long")
    final = connected_components(links).withColumnRenamed("node", "set_key")
    return described, sets.join(final, "set_key", "left").select("set_key", F.coalesce("component", "set_key").alias("component"), "first")


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, text, ...) -> (doc_id, n_shingles, component_id), one row per row.

    Words are split at white space, A-Z lower-cased. Two documents are linked
    when `percent` of the union of their distinct `width`-word shingles is in
    both; component_id is the smallest doc_id reachable by links. A text of
    fewer words is one shingle; null texts and texts without words have none
    and are linked with nothing. Repeated rows are linked like any copies. A
    null doc_id gives its group's smallest id, or null if there is none.
    """
    described, classes = _classes(docs, width, percent)
    smallest = classes.groupBy("component").agg(F.min("first.doc_id").alias("component_id"))
    classes = classes.join(smallest, "component").select("set_key", "component_id")
    return described.join(classes, "set_key", "left").select("doc_id", "n_shingles", F.when(F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of `docs` with the smallest doc_id of their group of linked documents.

    Groups are those of `jaccard_groups`. Documents without words are linked
    with nothing and stay. Rows equal in doc_id and text are one row.
    """
    described, classes = _classes(docs, width, percent)
    kept = classes.groupBy("component").agg(F.min("first").alias("first")).select("first.row_key").unionByName(described.where("set_key is null").select("row_key"))
    key = unused_name(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    return keyed.dropDuplicates([key]).join(kept.withColumnRenamed("row_key", key), key, "left_semi").select(*docs.columns)

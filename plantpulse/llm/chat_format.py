"""Write conversations in a chat template, with a loss mask, and read them back.

A turn is <|im_start|>role, a line break, the text, <|im_end|> and a line
break. Inside roles and texts every "<|" becomes "<\\|" (and "<\\|" becomes
"<\\\\|", and so on), so control strings occur as control only and the original
can be restored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

START, BREAK, END = "<|im_start|>", "\n", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)
PIECES = "conv_id long, piece long, formatted string, loss array<struct<start: int, end: int>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(column.cast(pa.large_string()).fill_null(""), pattern=r"<(\\*)\|", replacement=r"<\\\1|")


def restored(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def assemble(segments: list[pa.Array | str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate `segments` row by row into one buffer; also the start of each segment of each row, and the end."""
    lengths = np.empty((n, len(segments)), np.int64)
    for k, segment in enumerate(segments):
        lengths[:, k] = len(segment) if isinstance(segment, str) else pc.binary_length(segment).to_numpy(zero_copy_only=False)
    starts = np.concatenate(([0], np.cumsum(lengths)))
    out = np.empty(starts[-1], np.uint8)
    for k, segment in enumerate(segments):
        at = starts[k :: len(segments)][:n]
        if isinstance(segment, str):
            out[at[:, None] + np.arange(len(segment))] = np.frombuffer(segment.encode(), np.uint8)
        elif lengths[:, k].any():
            offsets = np.frombuffer(segment.buffers()[1], np.int64, n + 1, segment.offset * 8)
            source = np.frombuffer(segment.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
            out[np.repeat(at - (offsets[:-1] - offsets[0]), lengths[:, k]) + np.arange(len(source))] = source
    return out, starts


def _format(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece = TaskContext.get().partitionId() << 33
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        roles = pc.replace_substring(pc.replace_substring(escaped(batch.column("role")), "\\", "\\\\"), "\n", "\\n")
        out, starts = assemble([START, roles, BREAK, escaped(batch.column("text")), END], n)
        conversations = batch.column("conv_id").to_numpy()
        first = np.flatnonzero(np.concatenate(([True], conversations[1:] != conversations[:-1])))
        heads = starts[::5][first]
        texts = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(np.append(heads, len(out))), pa.py_buffer(out))

        characters = np.concatenate(([0], np.cumsum((out & 0xC0) != 0x80)))
        learnt = np.flatnonzero(pc.equal(batch.column("role"), "assistant").fill_null(False).to_numpy(zero_copy_only=False))
        owner = np.searchsorted(first, learnt, "right") - 1
        base = characters[heads[owner]]
        spans = pa.StructArray.from_arrays([pa.array((characters[starts[learnt * 5 + k]] - base).astype(np.int32)) for k in (3, 4)], ["start", "end"])
        loss = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(first) + 1)).astype(np.int32)), spans)
        yield pa.record_batch([conversations[first], np.arange(piece, piece + len(first)), texts.cast(pa.string()), loss], names=["conv_id", "piece", "formatted", "loss"])
        piece += len(first)


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, ...) -> (conv_id, piece, formatted, loss).

    A conversation's text is its pieces in order, most often one; a piece ends
    between turns, so a very long conversation is spread over several tasks.
    `loss` has the character spans of the assistant's texts in the piece. Turns
    are in order of turn, then role, then text, nulls first; a null role or
    text is empty, and repeated rows are repeated turns. conv_id must not be null.
    """
    order = ["conv_id", "turn", "role", "text"]
    turns = turns.select(*order)
    return turns.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_format, PIECES)


def _read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, state, done = None, None, []
    close = lambda: done.append((current, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]))

    def rows() -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * 6
        done.clear()
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()])], names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    for batch in batches:
        for row in batch.select(["conv_id", "formatted", "loss"]).to_pylist():
            if row["conv_id"] != current:
                if state:
                    close()
                current, state = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in TURN.findall(row["formatted"]):
                role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
                state[0] += 1
                state[1].update(f"{restored(role)}\n{restored(text)}\n".encode())
            for span in row["loss"]:
                text = restored(row["formatted"][span["start"] : span["end"]])
                state[2] += len(text)
                state[3].update(text.encode())
            state[4] += len(row["formatted"])
        yield rows()
    if state:
        close()
        yield rows()


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Counts and digests of what the formatted pieces say, one row per conversation.

    Digests are updated piece by piece, so a task never holds a whole conversation.
    """
    return pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(_read_back, DIGESTS)

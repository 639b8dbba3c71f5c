"""Token counts of documents and of their sections, from one encoding of each text."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"

_encoders: dict[int, tuple[tiktoken.Encoding, np.ndarray]] = {}


def read_vocabulary(path: str | None = None) -> bytes:
    """A file of ranks; without a path, VOCABULARY in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encoder(vocabulary: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder, made once a process, and the bytes in each token."""
    key = hash(vocabulary)
    if key not in _encoders:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}
        lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            lengths[rank] = len(token)
        _encoders[key] = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), lengths
    return _encoders[key]


def attribute(starts: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section, for token spans and section starts in order.

    A token that crosses a boundary belongs to the section of its first byte
    ("first") or to the one that holds most of it ("most"; the earlier if even).
    """
    section = np.searchsorted(sections, starts, "right") - 1
    if rule == "most":
        last = np.searchsorted(sections, ends - 1, "right") - 1
        for k in np.flatnonzero(last > section).tolist():
            cuts = np.clip(np.append(sections[section[k] : last[k] + 1], ends[k]), starts[k], ends[k])
            section[k] += int(np.argmax(np.diff(cuts)))
    return np.bincount(section, minlength=len(sections))


def section_tokens(docs: DataFrame, vocabulary: bytes, rule: str = "first") -> DataFrame:
    """(doc_id, text, ...) -> (doc_id, n_tokens, n_sections, section_tokens), one row per row.

    Sections are the paragraphs of a text: each line with the line break after
    it, so that they cover the text and their counts add up to n_tokens. Null
    and empty texts have no tokens and no sections. Control strings in a text
    are ordinary text.
    """
    if rule not in ("first", "most"):
        raise ValueError("rule must be 'first' or 'most'")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = encoder(shared.value)
        for batch in batches:
            totals, counts = [], []
            for text in batch.column("text"):
                data = text.as_py() or ""
                ends = np.cumsum(lengths[np.array(encoding.encode_ordinary(data), np.int64)])
                raw = np.frombuffer(data.encode(), np.uint8)
                sections = np.concatenate(([0], np.flatnonzero(raw == 10) + 1))
                sections = sections[sections < len(raw)]
                counts.append(attribute(np.concatenate(([0], ends[:-1])), ends, sections, rule) if len(raw) else [])
                totals.append(len(ends))
            yield pa.record_batch([batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(map(len, counts), pa.int64()), pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "n_tokens", "n_sections", "section_tokens"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, "doc_id long, n_tokens long, n_sections long, section_tokens array<long>")

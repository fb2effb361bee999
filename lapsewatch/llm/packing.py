"""Packing of documents into training sequences of equal attention cost."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How the vocabulary's byte-level BPE splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The vocabulary's one special token.
END_OF_TEXT = "<|endoftext|>"
LONGEST_SPACE = 100_000
PIECE_COLUMNS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_tokens")


def load_encoder(folder: str):
    """The byte-level BPE of ``byte_bpe_50k`` in ``folder``; gives the ids of ``byte_bpe_50k.json``."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def load_tokenizer(folder: str):
    """The same vocabulary in the library that defines its ids: slower, but it takes any text."""
    import tokenizers

    return tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def needs_tokenizer(text: str) -> bool:
    """Whether the fast encoder cannot encode ``text``: it holds a special token, or a run of white space too long for it."""
    return END_OF_TEXT in text or (len(text) > LONGEST_SPACE and re.search(rf"\s{{{LONGEST_SPACE}}}", text) is not None)


def balance(lengths: np.ndarray, capacity: int, quadratic: float = 1.0) -> list[tuple[int, int, int, int, int]]:
    """Assign documents to the fewest sequences: (document, start, length, sequence, offset) per piece.

    A piece of n tokens costs ``n + quadratic * n * n / capacity``. Full sequences are cut off
    long documents; the rest go, longest first, to the cheapest sequence with room. A rest that
    fits nowhere is cut over the emptiest ones, so less than one sequence of padding remains.
    """
    out, count = [], 0
    for d, n in enumerate(lengths):
        for k in range(int(n) // capacity):
            out.append((d, k * capacity, capacity, count, 0))
            count += 1
    rest = lengths % capacity
    open_ = -(-int(rest.sum()) // capacity)
    used, cost = np.zeros(open_, np.int64), np.zeros(open_)
    for d in np.argsort(-rest, kind="stable"):
        left, start = int(rest[d]), int(lengths[d] - rest[d])
        while left:
            room = capacity - used
            to = int(np.argmin(np.where(room >= left, cost, np.inf)))
            if room[to] < left:
                to = int(np.argmax(room))
            n = min(left, int(room[to]))
            out.append((int(d), start, n, count + to, int(used[to])))
            used[to] += n
            cost[to] += n + quadratic * n * n / capacity
            start, left = start + n, left - n
    return out


def pack(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 0,
         window_tokens: int = 2_000_000, with_ids: bool = True) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` tokens.

    One row per piece, with its ids unless ``with_ids`` is false. A null or empty text is one end
    token; repeated rows are packed each on their own; other columns are ignored. Each task packs
    its own input in windows of about ``window_tokens``, without a shuffle and in bounded memory.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema["doc_id"].dataType),
                           *(T.StructField(c, T.LongType()) for c in PIECE_COLUMNS)])
    if with_ids:
        schema = schema.add("ids", T.ArrayType(T.IntegerType()))

    def packed(ids: list[pa.Scalar], tokens: list[np.ndarray], first: int) -> tuple[pa.RecordBatch, int]:
        pieces = balance(np.array([len(t) for t in tokens]), capacity)
        size = np.bincount([p[3] for p in pieces], [p[2] for p in pieces]).astype(np.int64)
        cut = [tokens[d][s:s + n] for d, s, n, _, _ in pieces]
        rows = np.array([(s, n, zlib.crc32(own.tobytes()), len(tokens[d]), first + q, at, size[q])
                         for (d, s, n, q, at), own in zip(pieces, cut)], np.int64)
        columns = [pa.array([ids[p[0]] for p in pieces], ids[0].type), *map(pa.array, np.ascontiguousarray(rows.T))]
        if with_ids:
            columns.append(pa.array([own.astype(np.int32) for own in cut], pa.list_(pa.int32())))
        return pa.RecordBatch.from_arrays(columns, schema.names), first + len(size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, following = load_encoder(tokenizer_dir), TaskContext.get().partitionId() << 33
        tokenizer = None
        ids, tokens, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                text = text.as_py() or ""
                if needs_tokenizer(text):
                    tokenizer = tokenizer or load_tokenizer(tokenizer_dir)
                    own = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, end_id], "<u4")
                else:
                    own = np.array([*encoder.encode_ordinary(text), end_id], "<u4")
                ids.append(doc_id)
                tokens.append(own)
                held += len(own)
                if held >= window_tokens:
                    out, following = packed(ids, tokens, following)
                    ids, tokens, held = [], [], 0
                    yield out
        if ids:
            yield packed(ids, tokens, following)[0]

    return docs.select("doc_id", "text").mapInArrow(run, schema)

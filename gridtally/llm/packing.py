"""Packing tokenized documents into training sequences of a fixed length.

Best-fit decreasing: pieces are placed from longest to shortest, each into the
open sequence with the least room that still holds it. A segment tree over the
possible amounts of room finds that sequence in logarithmic time.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 2048
# Pieces packed together in one task; best fit gains almost nothing beyond this.
PIECES_PER_GROUP = 100_000
# How the vocabulary's tokenizer splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


@cache
def encoding(path: str):
    """The byte-level BPE of a rank file (a token in base 64 and its id per line).

    The end-of-text mark has the id after the last rank, also where it occurs in a text.
    Kept per process, so that a worker reads the file once.
    """
    from tiktoken import Encoding

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


@cache
def steady_encoding(path: str):
    """The same tokenizer by a slower library, which has no limit on runs of white space."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path.removesuffix(".tiktoken") + ".json")


def token_ids(path: str, text: str) -> np.ndarray:
    """The ids of a text of any length."""
    try:
        return encoding(path).encode_to_numpy(text, allowed_special="all").astype("<u4")
    except ValueError:  # about a million white-space characters in a row are too many to split
        return np.array(steady_encoding(path).encode(text, add_special_tokens=False).ids, "<u4")


def token_pieces(documents: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS,
                 end_token: int = 0) -> DataFrame:
    """Tokenize every text, end it with ``end_token`` and cut it if it is too long.

    Returns doc_id, piece, start, length, ids_crc32. Only documents over
    ``sequence_tokens`` are cut, and then all pieces but the first are full. A null
    text counts as empty: its only token is the end. Every input row is packed,
    repeated ones too; other columns are ignored. ``tokenizer_path`` is the rank file;
    a .json file of the same name lies beside it.
    """
    end = np.array([end_token], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(tokenizer_path, text.as_py() or "").tobytes() + end
                n = len(ids) // 4
                start, stop = 0, (n - 1) % sequence_tokens + 1
                for piece in range(-(-n // sequence_tokens)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + sequence_tokens
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, placed in the order given.

    The tree's leaf r counts the open bins with r tokens of room, an inner node
    those below it. The tightest bin is the first filled leaf at or after the length.
    """
    size = 1 << capacity.bit_length()
    tree = [0] * (2 * size)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0

    def change(room: int, by: int) -> None:
        node = size + room
        while node:
            tree[node] += by
            node >>= 1

    for i, length in enumerate(lengths.tolist()):
        node = size + length
        if not tree[node]:
            # Climb until a right neighbour has an open bin, then go down to its leftmost.
            while node > 1 and (node & 1 or not tree[node + 1]):
                node >>= 1
            node = node + 1 if node > 1 else 0
            while 0 < node < size:
                node = 2 * node if tree[2 * node] else 2 * node + 1
        if node:
            room = node - size
            chosen = open_bins[room].pop()
            change(room, -1)
        else:
            room, chosen, used = capacity, used, used + 1
        bins[i], offsets[i] = chosen, capacity - room
        if room > length:
            open_bins[room - length].append(chosen)
            change(room - length, 1)
    return bins, offsets


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS,
                group_pieces: int = PIECES_PER_GROUP) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (any columns with doc_id, piece and length).

    Pieces are dealt at random into groups of about ``group_pieces``, and each group
    is packed on its own; only numbers are moved. Pieces without gaps fill each
    sequence from offset 0.
    """
    pieces = pieces.checkpoint()
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = pieces.withColumns({"sequence_id": F.lit(0).cast("long"), "offset": F.lit(0).cast("long")}).schema

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets = best_fit(rows["length"].to_numpy(), sequence_tokens)
        return rows.assign(sequence_id=bins * groups + key[0], offset=offsets)

    group = F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(groups)).cast("long")
    return pieces.groupBy(group.alias("packed_with")).applyInPandas(pack, schema)


def pack_documents(documents: DataFrame, tokenizer_path: str,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize and pack all documents: the columns of ``token_pieces`` and of ``pack_pieces``."""
    return pack_pieces(token_pieces(documents, tokenizer_path, sequence_tokens), sequence_tokens)

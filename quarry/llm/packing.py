"""Packing of tokenised documents into training sequences of a fixed length.

Documents are tokenised, closed with an end token and cut at the sequence
length.  The pieces are dealt into random groups, and each group is packed on
its own by first-fit decreasing: pieces from long to short, each into the first
sequence with room for it.  A tournament tree over the free room of the
sequences finds that one in logarithmic time.
"""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from quarry.sources import scan_table

# Split pattern of byte-level BPE vocabularies.  The look-ahead only matters
# where white space is repeated; without it the splitter runs faster.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
SPLIT_REPEATED_SPACE = SPLIT.replace(r"|\s+", r"|\s+(?!\S)|\s+")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Callable[[str], list[int]]:
    """A text-to-ids function for a byte-level BPE vocabulary file.

    Gives the ids of ``tokenizers`` without added special tokens; a text that
    spells out a special token is left to that library, the others take a
    faster encoder built from the same merges.
    """
    import tiktoken
    from tokenizers import Tokenizer

    exact = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = [t["content"] for t in spec["added_tokens"]]
    # the vocabulary spells bytes as printable characters: those that are
    # printable stand for themselves, the rest follow from U+0100 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(byte_of[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    single, repeated = (tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
                        for name, pattern in (("single", SPLIT), ("repeated", SPLIT_REPEATED_SPACE)))
    twice = re.compile(r"\s\s")

    def encode(text: str) -> list[int]:
        if any(s in text for s in special):
            return exact.encode(text, add_special_tokens=False).ids
        return (repeated if twice.search(text) else single).encode_ordinary(text)

    return encode


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, for pieces of at most ``capacity``."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = int((lengths == capacity).sum())
    bins[order[:full]] = np.arange(full)
    rest = order[full:]
    leaves = 1 << max(0, len(rest) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a node holds the largest room below it
    for piece, length in zip(rest.tolist(), lengths[rest].tolist(), strict=True):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        bins[piece], offsets[piece] = full + node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def tokenize_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Cut each document's ids, with the end token, into pieces of at most ``capacity``."""
    fields = [StructField("doc_id", docs.schema["doc_id"].dataType), StructField("start", LongType()),
              StructField("length", LongType()), StructField("ids_crc32", LongType()),
              StructField("doc_tokens", LongType()), StructField("ids", ArrayType(IntegerType()))]

    def cut(batches: Iterator[pa.RecordBatch], most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)

        def take(batch: pa.RecordBatch, rows: list[int], pieces: list[tuple], parts: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())),
                       *(pa.array(c, pa.int64()) for c in zip(*pieces, strict=True)),
                       pa.ListArray.from_arrays(ends, np.concatenate(parts).astype(np.int32))]
            return pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

        for batch in batches:
            rows, pieces, parts, held = [], [], [], 0
            for row, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for start in range(0, len(ids), capacity):
                    part = ids[start:start + capacity]
                    rows.append(row)
                    pieces.append((start, len(part), zlib.crc32(part), len(ids)))
                    parts.append(part)
                    held += len(part)
                    if held >= most:
                        yield take(batch, rows, pieces, parts)
                        rows, pieces, parts, held = [], [], [], 0
            if rows:
                yield take(batch, rows, pieces, parts)

    return docs.select("doc_id", "text").mapInArrow(cut, StructType(fields))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048,
                   group_docs: int = 10_000, group_bytes: int = 1 << 25) -> DataFrame:
    """Assign every token of every document to a place in a training sequence.

    One row per piece: ``doc_id``, ``start`` (ids of the document before the
    piece), ``length``, ``ids_crc32``, ``doc_tokens``, the ``ids`` themselves,
    ``sequence_id`` and ``offset`` in the sequence.  A sequence is the ids of
    its pieces in the order of their offsets.

    ``group_docs`` and ``group_bytes`` bound the mean number of documents and the
    bytes of text whose pieces are packed together, and with them a task's memory;
    they hardly change the padding.  Pieces
    of one document may fall into different groups, so a very long document
    spreads over many.  A null or empty text is one piece holding the end
    token; repeated rows are packed like any others; an empty table gives no
    rows; columns other than ``doc_id`` and ``text`` are not read.
    """
    count, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    groups = max(1, math.ceil(count / group_docs), math.ceil((size or 0) / group_bytes))
    pieces = tokenize_pieces(docs, tokenizer, end_id, capacity).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    schema = StructType([*(f for f in pieces.schema if f.name != "group"),
                         StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(table: pa.Table) -> pa.Table:
        # a fixed order makes a recomputed group equal to the lost one
        table = table.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = first_fit_decreasing(table["length"].to_numpy(), capacity)
        group = table["group"][0].as_py()
        return (table.drop_columns("group").append_column("sequence_id", pa.array(bins + (group << 32)))
                .append_column("offset", pa.array(offsets)))

    return pieces.groupBy("group").applyInArrow(pack, schema)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder packed into sequences of 2048 tokens."""
    return pack_documents(scan_table(spark, folder, "documents"), default_tokenizer())

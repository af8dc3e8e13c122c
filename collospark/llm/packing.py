"""Packing tokenized documents into training sequences by their length histogram.

Documents are tokenized once and saved.  Only the number of documents of each length then goes to the driver, which
places the longest first, always into the sequences that are still shortest: all sequences with the same fill are
one entry with a count, so the work depends on the number of lengths, not of documents.  A document finds its place by
its rank among those of its length.
"""

from __future__ import annotations

import heapq
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collospark import runtime
from collospark.llm.joins import lookup
from collospark.llm.windows import slices

SLICE_CHARS = 2_000_000
SLICE_BYTES = 16_000_000
END = 0
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters whose class as letter, number or space has been the same in every Unicode version in use.
SETTLED = re.compile("[\x00-ɏΑ-ΡΣ-ϿА-я‐-‧‰-⁞ぁ-ゖァ-ヺ一-龥]*")


class ByteEncoder:
    """Encodes texts exactly as the ``tokenizers`` library does with a byte-level BPE file.

    Texts of well-known characters take the faster ``tiktoken`` path with the same vocabulary.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.exact = Tokenizer.from_file(path)
        # Byte-level vocabularies write every byte as a printable character.
        raw = {char: _byte_of(char) for char in ByteLevel.alphabet()}
        added = {t.content: i for i, t in self.exact.get_added_tokens_decoder().items()}
        words = {name: i for name, i in self.exact.get_vocab(with_added_tokens=True).items() if name not in added}
        ranks = {b"".join(raw[c] for c in name): i for name, i in words.items()}
        self.fast = tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> np.ndarray:
        if SETTLED.fullmatch(text):
            return np.append(self.fast.encode_to_numpy(text, allowed_special="all"), END).astype("<u4")
        return np.array([*self.exact.encode(text, add_special_tokens=False).ids, END], "<u4")


def _byte_of(char: str) -> bytes:
    """The byte that a byte-level vocabulary writes as ``char``: printable ones stand for themselves, the rest follow U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in plain]
    return bytes([ord(char) if ord(char) < 256 else hidden[ord(char) - 256]])


def place_lengths(counts: dict[int, int], size: int) -> tuple[dict[int, list[tuple[int, int, int, int, int]]], int]:
    """Place ``counts[length]`` pieces of every length into as few sequences of ``size`` tokens as can hold them.

    Returns the number of sequences and, for each length, runs ``first rank, start, part, sequence, offset``: from that
    rank on, ``part`` tokens from ``start`` go to the sequences that follow each other from ``sequence`` on.  A piece is
    cut only if even the emptiest sequence can't take it whole, and its rest is placed later, as a piece of its length.
    """
    sequences = -(-sum(n * length for length, n in counts.items()) // size)
    # Sequences of the same fill, as (fill, first, count); pieces of the same length, as (-length, source, start, rank, count).
    open_ = [(0, 0, sequences)] if sequences else []
    pieces = [(-length, length, 0, 0, n) for length, n in counts.items() if n and length]
    heapq.heapify(pieces)
    runs = defaultdict(list)
    while pieces:
        length, source, start, rank, n = heapq.heappop(pieces)
        fill, first, free = heapq.heappop(open_)
        part, both = min(-length, size - fill), min(n, free)
        runs[source].append((rank, start, part, first, fill))
        if n > both:
            heapq.heappush(pieces, (length, source, start, rank + both, n - both))
        if part < -length:
            heapq.heappush(pieces, (length + part, source, start + part, rank, both))
        if free > both:
            heapq.heappush(open_, (fill, first + both, free - both))
        if fill + part < size:
            heapq.heappush(open_, (fill + part, first, both))
    return runs, sequences


class _Places:
    """Finds the parts of the piece with a given length and rank in the runs of ``place_lengths``."""

    def __init__(self, runs: dict[int, list[tuple[int, int, int, int, int]]]):
        self.runs = defaultdict(list)
        for length, own in runs.items():
            for rank, start, *place in sorted(own):
                self.runs[length, start].append((rank, *place))

    def of(self, length: int, rank: int) -> Iterator[tuple[int, int, int, int]]:
        """``start, length, sequence, offset`` of each part."""
        start = 0
        while start < length:
            own = self.runs[length, start]
            first, part, sequence, offset = own[bisect_right(own, rank, key=itemgetter(0)) - 1]
            yield start, part, sequence + rank - first, offset
            start += part


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024) -> DataFrame:
    """Cut all documents into pieces and give each its place in a sequence of at most ``size`` tokens.

    A document's ids are those of its whole text by the byte-level BPE file ``tokenizer``, then id 0.  A null text counts
    as empty and repeated rows are documents of their own.  All sequences together hold fewer than ``size`` tokens less
    than they could.

    Returns one row per piece: ``doc_id, start`` (ids before it), ``length, ids`` (little-endian unsigned 32-bit
    integers), ``doc_tokens, sequence_id, offset``.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ranks, full = ByteEncoder(tokenizer), defaultdict(int), 0
        part = TaskContext.get().partitionId()
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for piece in slices(texts, SLICE_CHARS):
                rows = []
                for text in texts[piece]:
                    ids = encoder.encode(text)
                    rest = len(ids) % size
                    rows.append((ids.tobytes(), part, rest, ranks[rest], full))
                    ranks[rest] += 1
                    full += len(ids) // size
                columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.binary(), pa.int32(), pa.int32(), pa.int64(), pa.int64()])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(piece.start, piece.stop - piece.start), *columns], names)

    kind = dict(docs.dtypes)["doc_id"]
    names = ["doc_id", "ids", "part", "rest", "rank", "full"]
    rows = docs.selectExpr("doc_id", "cast(text as string) text")
    rows = runtime.cut_lineage(rows.mapInArrow(encode, f"doc_id {kind}, ids binary, part int, rest int, rank bigint, full bigint"))

    # Ranks start at 0 in every part; those of earlier parts go before.
    whole = F.floor(F.octet_length("ids") / (4 * size))
    sizes = runtime.cut_lineage(rows.groupBy("part", "rest").agg(F.count(F.lit(1)).alias("n"), F.sum(whole).alias("whole")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = sizes.groupBy("part").agg(F.sum("whole").alias("whole"))
    by_part = by_part.select("part", F.coalesce(F.sum("whole").over(earlier.partitionBy(F.lit(0))), F.lit(0)).alias("full_before"))
    ranks = sizes.select("part", "rest", F.coalesce(F.sum("n").over(earlier.partitionBy("rest")), F.lit(0)).alias("rank_before"))
    totals = sizes.groupBy("rest").agg(F.sum("n").alias("n"), F.sum("whole").alias("whole")).collect()
    runs, sequences = place_lengths({r.rest: r.n for r in totals}, size)
    places = _Places(runs)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("ids", "rest", "rank", "full")]
            for piece in slices(columns[0], SLICE_BYTES):
                found = []
                for row, (ids, rest, rank, full) in enumerate(zip(*(c[piece] for c in columns), strict=True), piece.start):
                    tokens = len(ids) // 4
                    spans = [(i * size, size, sequences + full + i, 0) for i in range(tokens // size)]
                    spans += [(tokens - rest + start, *place) for start, *place in places.of(rest, rank)]
                    found += [(row, s, n, ids[4 * s : 4 * (s + n)], tokens, *place) for s, n, *place in spans]
                arrays = [pa.array([f[i] for f in found], pa.binary() if i == 3 else pa.int64()) for i in range(7)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].take(arrays[0]), *arrays[1:]], out)

    out = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    placed = lookup(lookup(rows, ranks, ["part", "rest"]), by_part, ["part"])
    placed = placed.select("doc_id", "ids", "rest", (F.col("rank") + F.col("rank_before")).alias("rank"), (F.col("full") + F.col("full_before")).alias("full"))
    return placed.mapInArrow(cut, f"doc_id {kind}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")

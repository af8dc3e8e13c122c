"""Removing long passages that occur more than once, within a document or across documents.

A passage is any ``window`` consecutive words.  Comparing all windows would shuffle a row per word, so short phrases go
first: of every run of phrases that can lie in one window, the one with the smallest hash is chosen.  Equal windows
choose the same phrase, so only phrases chosen at least twice can lie in a recurring passage.  These phrases are
compiled into Aho-Corasick automata, one for each shard of documents; the documents are streamed through them, and
the windows around each hit are compared by hash with those of all other documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collospark import runtime
from collospark.llm.joins import lookup
from collospark.llm.windows import sliding, slices, window_hashes, word_codes

# Bytes of text whose phrases share an automaton.
SHARD_BYTES = 8_000_000
WORD_BITS = np.uint64(0xFFFFFFFF)


def _chosen(codes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the phrases with the smallest hash of some window."""
    size = window // 2
    run = window - size + 1
    hashes = window_hashes(codes, size)
    least = np.pad(sliding(hashes, run, np.minimum), run - 1)
    if len(codes) < window:
        return np.zeros(0, np.int64), hashes[:0]
    at = np.flatnonzero(sliding(least, run, np.maximum) == hashes)
    return at, hashes[at]


def _phrases(docs: DataFrame, window: int) -> DataFrame:
    """``doc, phrase, times``: the distinct phrases chosen in each document."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                rows.append(np.unique(_chosen(word_codes(text.encode().split()), window)[1], return_counts=True))
            columns = [
                batch["doc"],
                pa.array([phrases.view(np.int64) for phrases, _ in rows], pa.list_(pa.int64())),
                pa.array([(times > 1) for _, times in rows], pa.list_(pa.bool_())),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "phrases", "again"])

    found = docs.mapInArrow(choose, "doc bigint, phrases array<bigint>, again array<boolean>")
    found = runtime.cut_lineage(found).select("doc", F.explode(F.arrays_zip("phrases", "again")).alias("x"))
    return found.select("doc", F.col("x.phrases").alias("phrase"), F.col("x.again").alias("again"))


def _shard_windows(docs: list[int], texts: list[str], recurring: list[list[int]], window: int) -> pa.RecordBatch:
    """Stream one shard's documents through the automaton of their recurring phrases.

    Windows that recur within the shard are settled here and come back as runs of starts without a hash.  Every
    distinct window near a phrase comes back once with its hash, to be compared with other shards.
    """
    size = window // 2
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH, ahocorasick.KEY_SEQUENCE)
    codes = [word_codes(t.encode().split()) for t in texts]
    letters = [tuple((c & WORD_BITS).tolist()) for c in codes]
    for code, letter, wanted in zip(codes, letters, recurring, strict=True):
        at, hashes = _chosen(code, window)
        for i in at[np.isin(hashes.view(np.int64), wanted)].tolist():
            automaton.add_word(letter[i : i + size])
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    if len(automaton):
        automaton.make_automaton()
        for n, (code, letter) in enumerate(zip(codes, letters, strict=True)):
            if len(letter) < window:
                continue
            ends = np.array([end for end, _ in automaton.iter(letter)], np.int64)
            near = np.zeros(len(letter) + 2, np.int64)
            np.add.at(near, np.maximum(ends - window + 1, 0), 1)
            np.add.at(near, np.minimum(ends - size + 2, len(letter) + 1), -1)
            starts = np.flatnonzero(np.cumsum(near)[: len(letter) - window + 1])
            parts.append((np.full(len(starts), n), starts, window_hashes(code, window)[starts]))
    owner, starts, hashes = (np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.zeros(0, np.int64)] * 3
    _, first, which, times = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    settled = np.flatnonzero(times[which] > 1)
    turn = np.flatnonzero((np.diff(starts[settled]) != 1) | (np.diff(owner[settled]) != 0)) + 1
    heads = settled[np.concatenate([[0], turn])] if len(settled) else settled
    runs = np.diff(np.concatenate([[0], turn, [len(settled)]])) if len(settled) else settled
    rows = np.concatenate([heads, first])
    ids = np.array(docs, np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids[owner[rows]] if len(rows) else np.zeros(0, np.int64)),
            pa.array(starts[rows].astype(np.int32)),
            pa.array(np.concatenate([runs, np.ones(len(first))]).astype(np.int32)),
            pa.array(np.concatenate([hashes[heads], hashes[first]]).view(np.int64), mask=np.arange(len(rows)) < len(heads)),
        ],
        ["doc", "start", "n", "window"],
    )


def _recurring_starts(docs: DataFrame, window: int) -> DataFrame:
    """``doc, starts, runs``: where recurring windows start in each document, as runs of consecutive words."""
    phrases = _phrases(docs, window)
    again = phrases.groupBy("phrase").agg(F.count(F.lit(1)).alias("n"), F.max("again").alias("again"))
    again = again.filter("n > 1 or again").select("phrase", F.lit(True).alias("recurs"))
    wanted = lookup(phrases.select("doc", "phrase"), again, ["phrase"]).filter("recurs")
    wanted = wanted.groupBy("doc").agg(F.collect_set("phrase").alias("phrases"))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, lists = (batch[c].to_pylist() for c in ("doc", "text", "phrases"))
            for part in slices(texts, SHARD_BYTES):
                yield _shard_windows(ids[part], texts[part], lists[part], window)

    found = docs.join(wanted, "doc").mapInArrow(locate, "doc bigint, start int, n int, window bigint")
    found = runtime.cut_lineage(found)
    # A shard sends each window once, so even a passage in every document has only as many rows as there are shards.
    times = F.count(F.lit(1)).over(Window.partitionBy("window"))
    met = found.filter("window is not null").withColumn("times", times).filter("times > 1")
    starts = found.filter("window is null").select("doc", "start", "n").unionAll(met.select("doc", "start", "n"))
    starts = starts.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "n"))).alias("runs"))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, firsts, lengths = [], [], []
            for doc, runs in zip(batch["doc"].to_pylist(), batch["runs"], strict=True):
                flat = runs.values.flatten()
                start, stop = flat[0].to_numpy().astype(np.int64), flat[1].to_numpy().astype(np.int64)
                stop = np.maximum.accumulate(start + stop)
                new = np.flatnonzero(np.append(True, start[1:] > stop[:-1]))
                ids += [doc] * len(new)
                firsts.append(start[new])
                lengths.append(np.append(stop[new[1:] - 1], stop[-1]) - start[new])
            columns = [pa.array(ids, pa.int64()), *(pa.array(np.concatenate([*x, np.zeros(0, int)]).astype(np.int32)) for x in (firsts, lengths))]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "start", "n"])

    return starts.mapInArrow(joined, "doc bigint, start int, n int")


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also stand, unchanged, anywhere else.

    Returns one row per document: ``doc_id, n_words, n_removed, text``, the kept words joined by one space.  All
    occurrences go, the first too, and windows may overlap within a document.  Words are parted by spaces and control
    white space.  Null texts have no words.  Rows that repeat a document count as occurrences.  Sequences are compared
    by 64-bit hashes.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.xxhash64("doc_id", text).alias("doc"), text.alias("text"))
    # Equal rows share their key; their texts and so their passages are the same.
    once = _recurring_starts(rows.select("doc", "text"), window)
    runs, count = runtime.save_counted(once)
    runs = runs.groupBy("doc").agg(F.collect_set(F.struct("start", "n")).alias("runs"))
    if count <= runtime.broadcast_rows(docs.sparkSession):
        runs = F.broadcast(runs)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, gone = [], [], []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True):
                words = text.encode().split()
                keep = np.ones(len(words), bool)
                for run in runs or []:
                    keep[run["start"] : run["start"] + run["n"] + window - 1] = False
                texts.append(b" ".join([w for w, k in zip(words, keep.tolist(), strict=True) if k]).decode())
                sizes.append(len(words))
                gone.append(len(words) - int(keep.sum()))
            columns = [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    kind = dict(docs.dtypes)["doc_id"]
    return rows.join(runs, "doc", "left").select("doc_id", "text", "runs").mapInArrow(
        remove, f"doc_id {kind}, n_words bigint, n_removed bigint, text string"
    )

"""Near duplicates by SimHash fingerprints, searched with a generalised pigeonhole.

Bits that tend to agree are grouped into the same partition of the fingerprint.  Two fingerprints within distance
``d`` agree up to ``t[i]`` bits in some partition ``i`` whenever the numbers ``t[i] + 1`` add up to ``d + 1``.  Dynamic
programming picks the thresholds that leave the fewest estimated candidates, counted over all fingerprints; every
fingerprint then probes its partitions at those distances and candidates are verified on all bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from collospark import runtime
from collospark.llm.components import connected_components
from collospark.llm.joins import lookup

BITS = 64
SEED = 42
# Shingles whose bits are unpacked at a time.
VOTES = 1 << 16
# Fingerprints of a partition value that are compared pair by pair; larger groups are linked through shared neighbours.
CROWD = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority of the XXH64 bits of the text's word shingles; a tie is 0, and so is a text without words."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) > shingle:
        words = [b" ".join(w) for w in zip(*(words[i:] for i in range(shingle)), strict=False)]
    else:
        words = [b" ".join(words)]
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(words), VOTES):
        hashes = np.array([xxhash.xxh64_intdigest(w, SEED) for w in words[start : start + VOTES]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(words), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fp`` of every whole text, with A-Z in lower case; ``fp`` holds the 64 bits as a signed integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint((t or "").encode(), shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(marks.view(np.int64))], ["doc_id", "fp"])

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(
        hashed, "doc_id bigint, fp bigint"
    )


def bit_agreement(marks: DataFrame) -> np.ndarray:
    """For every two bits, the number of fingerprints in which both are 1 (64 x 64), over all fingerprints."""

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            raw = batch["fp"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BITS * BITS)), pa.array(both.ravel().astype(np.int64))], ["cell", "n"]
        )

    rows = marks.select("fp").mapInArrow(together, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros(BITS * BITS)
    for row in rows.collect():  # 64 x 64 rows
        out[row.cell] = row.n
    return out.reshape(BITS, BITS)


def partition_bits(both: np.ndarray, total: int, parts: int) -> list[list[int]]:
    """Deal the bits into equal partitions, each grown from a free bit by those most correlated with it."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    tied = np.abs((both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread))
    free, out = list(range(BITS)), []
    for size in [len(a) for a in np.array_split(np.arange(BITS), parts)]:
        part = [free.pop(0)]
        while len(part) < size:
            part.append(free.pop(int(np.argmax(tied[part][:, free].sum(0)))))
        out.append(sorted(part))
    return out


def _mask(bits: list[int] | tuple[int, ...]) -> int:
    return int(np.array([sum(1 << b for b in bits)], np.uint64).view(np.int64)[0])


def _probes(part: list[int], threshold: int) -> list[int]:
    return [_mask(flips) for n in range(threshold + 1) for flips in combinations(part, n)]


def allot_thresholds(costs: list[list[float]], distance: int) -> list[int]:
    """One threshold per partition, -1 for none, at the least total cost such that ``sum(t + 1) == distance + 1``.

    ``costs[i][t]`` is the cost of probing partition ``i`` up to distance ``t``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (total, chosen) in best.items():
            for t in range(-1, distance - spent + 1):
                option = (total + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                if spent + t + 1 not in step or option < step[spent + t + 1]:
                    step[spent + t + 1] = option
        best = step
    return best[distance + 1][1]


def probing_plan(marks: DataFrame, total: int, distance: int) -> list[tuple[list[int], int]]:
    """Partitions and thresholds with the fewest estimated candidates and probes, for 2 to ``distance + 1`` partitions.

    Candidates at distance 0 are counted from how often each partition value occurs; how many more come with each
    further bit follows from how often each bit agrees between two fingerprints.
    """
    both = bit_agreement(marks)
    share = np.diag(both) / max(total, 1)
    agree = np.clip(share**2 + (1 - share) ** 2, 1e-6, 1 - 1e-6)
    odds = (1 - agree) / agree
    plans = [partition_bits(both, total, parts) for parts in range(2, distance + 2)]
    parts = [(p, i, part) for p, plan in enumerate(plans) for i, part in enumerate(plan)]
    values = F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col("fp").bitwiseAND(F.lit(_mask(part))).alias("v"))
                                 for k, (_, _, part) in enumerate(parts)]))
    often = marks.select(values.alias("x")).groupBy("x").count()
    pairs = {r.k: r.n for r in often.groupBy("x.k").agg(F.sum(F.col("count") * (F.col("count") - 1.0)).alias("n")).collect()}
    options = []
    for p, plan in enumerate(plans):
        costs = []
        for k in (k for k, x in enumerate(parts) if x[0] == p):
            more = [1.0]  # elementary symmetric sums of the odds: exactly n bits differ
            for o in odds[parts[k][2]]:
                more = [a + o * b for a, b in zip([*more, 0.0], [0.0, *more], strict=True)][: distance + 1]
            chance = total * (total - 1.0) * np.prod(agree[parts[k][2]])
            found = np.cumsum([max(pairs.get(k, 0), chance) * m for m in more])
            costs.append([float(found[t] + total * len(_probes(parts[k][2], t))) for t in range(distance + 1)])
        thresholds = allot_thresholds(costs, distance)
        options.append((sum(c[t] for c, t in zip(costs, thresholds, strict=True) if t >= 0), p, thresholds))
    _, p, thresholds = min(options)
    return [(part, t) for part, t in zip(plans[p], thresholds, strict=True) if t >= 0]


def links(marks: DataFrame, total: int, distance: int) -> DataFrame:
    """Links ``a, b`` between the ``node`` values of fingerprints (``fp, node``, distinct) that connect all near ones.

    Where a partition value is shared by few fingerprints, they are compared pair by pair.  Crowds, such as a large
    group of near copies, would give a quadratic number of pairs.  There each fingerprint names all values within half
    the distance instead: two fingerprints are near exactly if they name a common value, and all who name it hang on
    one.  Both ways are exact.
    """
    plan = probing_plan(marks, total, distance)
    probes = [
        F.struct(
            F.lit(i).alias("part"),
            F.col("fp").bitwiseXOR(F.lit(flip)).bitwiseAND(F.lit(_mask(part))).alias("value"),
            F.lit(flip == 0).alias("home"),
        )
        for i, (part, threshold) in enumerate(plan)
        for flip in _probes(part, threshold)
    ]
    probing = marks.select("fp", "node", F.explode(F.array(*probes)).alias("at")).select("fp", "node", "at.*")
    sizes = probing.groupBy("part", "value").agg(F.count(F.lit(1)).alias("size"), F.max("home").alias("lived"))
    sizes = sizes.filter("lived and size > 1").select("part", "value", "size")
    met = runtime.cut_lineage(lookup(probing, sizes, ["part", "value"]).filter("size is not null"))

    few = met.filter(F.col("size") <= CROWD)
    other = few.select("part", "value", F.col("fp").alias("fp2"), F.col("node").alias("node2"))
    near = F.bit_count(F.col("fp").bitwiseXOR(F.col("fp2"))) <= distance
    pairs = few.filter("home").join(other, ["part", "value"]).filter((F.col("node") != F.col("node2")) & near)
    pairs = pairs.select(F.col("node").alias("a"), F.col("node2").alias("b"))

    crowd = met.filter(F.col("size") > CROWD).select("fp", "node").distinct()
    flips = _probes(list(range(BITS)), distance // 2)
    named = crowd.select("node", F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(f)) for f in flips])).alias("named"))
    # At most one fingerprint for each flip names a value, so these sets are small whatever the data.
    sets = named.groupBy("named").agg(F.collect_set("node").alias("nodes")).filter("size(nodes) > 1")
    hung = sets.select(F.array_min("nodes").alias("a"), F.explode("nodes").alias("b")).filter("a <> b")
    return pairs.unionAll(hung)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` (even) differing bits.

    Returns one row per document: ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest
    ``doc_id`` that can be reached.  Texts of fewer words than a shingle are hashed whole; texts without words, null
    ones included, have fingerprint zero and link like any other.  Equal fingerprints are one node, so a large group of
    copies costs one row.  A row without ``doc_id`` gets the component of its fingerprint's other rows, or null.
    """
    if distance < 2 or distance % 2:
        raise ValueError(f"distance must be even and at least 2, not {distance}")
    rows = runtime.cut_lineage(fingerprints(docs, shingle))
    marks = rows.groupBy("fp").agg(F.min("doc_id").alias("node")).filter("node is not null")
    marks, total = runtime.save_counted(marks)
    found = connected_components(links(marks, total, distance))
    named = lookup(marks, found, ["node"]).select("fp", F.coalesce("component", "node").alias("component_id"))
    return lookup(rows, named, ["fp"]).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )

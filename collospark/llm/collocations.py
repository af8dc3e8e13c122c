"""Mining collocations of two to five words per language with double-array tries.

Texts are saved once as arrays of 64-bit codes of their frequent words.  Length by length, sums over hash buckets give an
upper bound of every phrase's frequency.  A phrase stays a candidate only if its bucket and both phrases one word shorter inside it reach
the minimum, so no frequent phrase is lost.  The candidates are then counted exactly in one pass: each task lays those of
its own texts in tries, in which numpy moves the states of all text positions one word further at a time, and Spark adds up
the tasks' counts.  No task ever holds the candidates of other texts, so the work grows with the texts alone.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from collospark import runtime
from collospark.llm.joins import lookup
from collospark.llm.windows import scrambled, slices
from collospark.operators.joins import attach_rows

LONGEST = 5
SLICE_BYTES = 1_000_000
REMEMBERED_WORDS = 100_000
# A task counts so many words at a time, with tries of so many phrases.
COUNTED_WORDS, SHARD_PHRASES = 1_000_000, 200_000
# It adds up the counts of so many phrases before it passes them on.
HELD_PHRASES = 500_000
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
# Buckets have numbers of so many bits.  A task keeps one bit for each value of the first of them and of the last of them;
# a bucket is taken for frequent if both its bits are set.
BUCKET_BITS, FILTER_BITS = 32, 26
# Buckets are counted in parts that share all but so many bits.  Tasks add up so many buckets before they pass them on.
PART_BITS, HELD_BUCKETS = 20, 2_000_000
# Capitals become small, a dot stands for everything that ends a piece, and a space for a tab.
TABLE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
KEY = ["lang", "phrase"]
# Tries place nodes with more children one by one.
FEW_CHILDREN = 8
SPREAD = np.uint64(0x9E3779B97F4A7C15)


class _Codes(dict):
    """A 64-bit code for each word, the one that Spark's ``xxhash64`` gives it, and 0 for the end of a piece."""

    def __init__(self):
        super().__init__({b".": 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = code = xxhash.xxh64_intdigest(word, 42)
        return code


def _texts(docs: DataFrame) -> DataFrame:
    lang, text = (F.coalesce(F.col(c).cast("string"), F.lit(other)).alias(c) for c, other in (("lang", "und"), ("text", "")))
    return docs.select(lang, text)


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Language, word codes and words of texts of one language, end to end."""
    codes = _Codes()
    for batch in batches:
        langs, texts = (batch[c].to_pylist() for c in ("lang", "text"))
        for piece in slices(texts, SLICE_BYTES):
            own: dict[str, list[bytes]] = {}
            for lang, text in zip(langs[piece], texts[piece], strict=True):
                own.setdefault(lang, []).append(text.encode())
            for lang, parts in own.items():
                if len(codes) > REMEMBERED_WORDS:
                    codes = _Codes()
                words = b".".join([*parts, b""]).translate(TABLE).replace(b".", b" . ").split()
                yield lang, np.fromiter(map(codes.__getitem__, words), np.uint64, len(words)), words


def _coded(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """``lang, codes, n, words``: texts as word codes, end to end, how many, and the words met first there.

    Words that ``bits`` tells to be rare count in ``n`` but are stored as ends of pieces, since no frequent phrase has them.
    """
    schema = pa.schema({"lang": pa.string(), "codes": pa.binary(), "n": pa.int64(), "words": pa.list_(pa.string())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[int] = set()
        for lang, codes, words in _encoded(batches):
            ((_, starts, _),) = _possible(lang, codes, bits, 1, 1)
            kept = np.zeros_like(codes)
            kept[starts] = codes[starts]
            if len(told) > REMEMBERED_WORDS:
                told = set()
            found, first = (x.tolist() for x in np.unique(codes[starts], return_index=True))
            new = [words[starts[i]].decode() for code, i in zip(found, first, strict=True) if code not in told]
            told.update(found)
            row = {"lang": lang, "codes": kept.tobytes(), "n": np.count_nonzero(codes), "words": new}
            yield pa.RecordBatch.from_pylist([row], schema)

    return runtime.cut_lineage(texts.mapInArrow(encode, "lang string, codes binary, n bigint, words array<string>"))


@contextmanager
def _few_rows_per_batch(spark: SparkSession) -> Iterator[None]:
    """Hand coded texts to Python a few at a time, since each row is large; the session's setting is put back."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, "8")
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def _flat(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    for batch in batches:
        for lang, raw in zip(batch["lang"].to_pylist(), batch["codes"], strict=True):
            yield lang, np.frombuffer(raw.as_buffer(), np.uint64)


def _possible(lang: str, codes: np.ndarray, bits: np.ndarray, known: int, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Length, starts and hashes of the phrases that may be frequent; ``bits`` tells for up to ``known`` words."""
    starts = np.flatnonzero(codes)
    hashes = np.full(len(starts), xxhash.xxh3_64_intdigest(lang), np.uint64)
    for size in range(1, longest + 1):
        if size > 1:
            both = np.flatnonzero(np.diff(starts) == 1)
            starts, hashes = starts[both], hashes[both]
        hashes = scrambled(hashes * SPREAD + codes[starts + size - 1])
        if size <= known:
            may = _marked(hashes, bits)
            starts, hashes = starts[may], hashes[may]
        yield size, starts, hashes


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _marked(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Where the hashes are whose buckets have both their bits set."""
    may = np.arange(len(hashes))
    for shift in (0, BUCKET_BITS - FILTER_BITS):
        cells = (_buckets(hashes[may]) >> shift) & ((1 << FILTER_BITS) - 1)
        may = may[(bits[cells >> 5] >> (cells & 31).astype(np.uint32)) & np.uint32(1) > 0]
    return may


def _no_bits() -> np.ndarray:
    return np.zeros(1 << (FILTER_BITS - 5), np.uint32)


def _with_marks(bits: np.ndarray, found: DataFrame) -> np.ndarray:
    """Set both bits of every ``bucket`` in ``found``."""
    cells = [F.shiftright("bucket", shift).bitwiseAND((1 << FILTER_BITS) - 1) for shift in (0, BUCKET_BITS - FILTER_BITS)]
    cell = F.col("cell")
    words = found.select(F.explode(F.array(*cells)).alias("cell")).groupBy(F.shiftright(cell, 5).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(cell & 31 as int))")).alias("bits"))
    words = words.toPandas()
    bits = bits.copy()
    bits[words["at"].to_numpy(np.int64)] |= words["bits"].to_numpy(np.int64).astype(np.uint32)
    return bits


def _packed(buckets: np.ndarray) -> pa.RecordBatch:
    """``part, n, steps, times``: the distinct buckets and how often each occurs, cut into parts of the bucket range.

    Each part lists the distances between its sorted buckets, byte plane by byte plane, so that it compresses well.
    """
    found, times = np.unique(buckets, return_counts=True)
    parts = found >> PART_BITS
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    steps = np.diff(found, prepend=0)
    steps[starts] = found[starts] & ((1 << PART_BITS) - 1)
    ends = np.append(starts[1:], len(found))
    packed = [[_squeezed(v[a:b]) for a, b in zip(starts, ends, strict=True)] for v in (steps, times)]
    arrays = [pa.array(parts[starts]), pa.array(ends - starts), *(pa.array(p, pa.binary()) for p in packed)]
    return pa.RecordBatch.from_arrays(arrays, ["part", "n", "steps", "times"])


def _squeezed(values: np.ndarray) -> bytes:
    return pa.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unsqueezed(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").reshape(-1).astype(np.int64)


def _summed(found: list[np.ndarray], times: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, at = np.unique(np.concatenate(found), return_inverse=True)
    return found, np.bincount(at, np.concatenate(times), len(found)).astype(np.int64)


def _frequent_buckets(texts: DataFrame, least: int, bits: np.ndarray, size: int) -> np.ndarray:
    """Add the buckets that ``least`` phrases of ``size`` words fall into; ``texts`` are coded, but for single words plain."""
    read = _encoded if size == 1 else _flat

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = [], 0
        for lang, codes, *_ in read(batches):
            for length, _, hashes in _possible(lang, codes, bits, size - 1, size):
                if length == size:
                    held.append(_buckets(hashes))
                    total += len(hashes)
            if total >= HELD_BUCKETS:
                yield _packed(np.concatenate(held))
                held, total = [], 0
        if total:
            yield _packed(np.concatenate(held))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found, times, total = None, [], [], 0

        def frequent() -> pa.RecordBatch:
            buckets, sums = _summed(found, times)
            return pa.RecordBatch.from_arrays([pa.array((part << PART_BITS) + buckets[sums >= least])], ["bucket"])

        for batch in batches:
            for row in batch.to_pylist():
                if found and row["part"] != part:
                    yield frequent()
                    found, times, total = [], [], 0
                part = row["part"]
                found.append(np.cumsum(_unsqueezed(row["steps"], row["n"])))
                times.append(_unsqueezed(row["times"], row["n"]))
                total += row["n"]
                if total >= HELD_BUCKETS:
                    buckets, sums = _summed(found, times)
                    found, times, total = [buckets], [sums], 0
        if found:
            yield frequent()

    counted = texts.select("lang", "text" if size == 1 else "codes").mapInArrow(count, "part bigint, n bigint, steps binary, times binary")
    found = counted.repartition("part").sortWithinPartitions("part").mapInArrow(add, "bucket bigint")
    return _with_marks(bits, found)


class PhraseTrie:
    """A trie in shared arrays: the child of node ``n`` by letter ``c`` is in slot ``base[n] + c`` if ``owner`` names ``n`` there.

    ``keys`` are sequences of 64-bit codes; ``ends[i]`` is the node in which ``keys[i]`` ends.
    """

    def __init__(self, keys: list[np.ndarray]):
        self.alphabet, letters = np.unique(np.concatenate([np.zeros(1, np.uint64), *keys]), return_inverse=True)
        sizes = np.array([len(key) for key in keys])
        starts, most, nodes = np.cumsum(sizes) - sizes + 1, len(self.alphabet), 1
        self.ends = np.zeros(len(keys), np.int64)
        links = []
        for depth in range(sizes.max()):
            longer = np.flatnonzero(sizes > depth)
            found, at = np.unique(self.ends[longer] * most + letters[starts[longer] + depth], return_inverse=True)
            self.ends[longer] = nodes + at
            nodes += len(found)
            links.append(found)
        parents, letters = np.divmod(np.concatenate(links), most)
        self._place(parents, letters, np.random.default_rng(0))

    def _place(self, parents: np.ndarray, letters: np.ndarray, numbers: np.random.Generator) -> None:
        """Give each node a base at which the slots of all its children are free, nodes with the most children first.

        Node ``i + 1`` is the child of ``parents[i]`` by ``letters[i]``; ``parents`` is sorted.
        """
        most, nodes = len(self.alphabet), len(parents) + 1
        self.base = np.zeros(nodes, np.int64)
        self.owner = np.full(3 * (nodes + most), -1)
        families, starts, sizes = np.unique(parents, return_index=True, return_counts=True)
        for i in sorted(np.flatnonzero(sizes > FEW_CHILDREN).tolist(), key=lambda i: (-sizes[i], i)):
            own, base = letters[starts[i] : starts[i] + sizes[i]], None
            for _ in range(30):
                tries = numbers.integers(0, len(self.owner) - most, 64)
                fits = np.flatnonzero((self.owner[tries[:, None] + own[:8]] < 0).all(axis=1))
                base = next((t for t in tries[fits].tolist() if (self.owner[t + own] < 0).all()), None)
                if base is not None:
                    break
            if base is None:
                base, self.owner = len(self.owner), np.append(self.owner, np.full(most, -1))
            self.base[families[i]], self.owner[base + own] = base, families[i]
        for size in range(FEW_CHILDREN, 1, -1):
            self._place_together(families[sizes == size], letters[starts[sizes == size, None] + np.arange(size)], numbers)
        only = sizes == 1
        free = most + np.flatnonzero(self.owner[most:] < 0)[: np.count_nonzero(only)]
        self.base[families[only]], self.owner[free] = free - letters[starts[only]], families[only]
        self.owner = np.append(self.owner, np.full(most, -1))
        self.child = np.zeros(len(self.owner), np.int64)
        self.child[self.base[parents] + letters] = np.arange(1, nodes)

    def _place_together(self, families: np.ndarray, letters: np.ndarray, numbers: np.random.Generator) -> None:
        """Place nodes with equally many children: all try a base at once, and those that don't get every slot try again."""
        claims = np.full(len(self.owner), -1)
        while len(families):
            tries = numbers.integers(0, len(self.owner) - len(self.alphabet), len(families))
            slots = tries[:, None] + letters
            claims[slots] = families[:, None]
            fits = ((self.owner[slots] < 0) & (claims[slots] == families[:, None])).all(axis=1)
            self.base[families[fits]], self.owner[slots[fits]] = tries[fits], families[fits, None]
            families, letters = families[~fits], letters[~fits]

    def count(self, codes: np.ndarray) -> np.ndarray:
        """How often each key stands in ``codes``, overlaps included."""
        at = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        letters = np.where(self.alphabet[at] == codes, at, 0)
        total = np.zeros(len(self.base), np.int64)
        places = np.flatnonzero(letters)
        nodes = np.zeros(len(places), np.int64)
        while len(places):
            slots = self.base[nodes] + letters[places]
            alive = (self.owner[slots] == nodes) & (letters[places] > 0)
            places, nodes = places[alive] + 1, self.child[slots[alive]]
            total += np.bincount(nodes, minlength=len(total))
            places, nodes = places[places < len(letters)], nodes[places < len(letters)]
        return total[self.ends]


def _counts_by_task(coded: DataFrame, bits: np.ndarray) -> DataFrame:
    """``lang, phrase, f``: each task's exact counts of the phrases that may be frequent, as lists of word codes."""
    most, room = SHARD_PHRASES, HELD_PHRASES

    def tally(lang: str, codes: np.ndarray) -> list[np.ndarray]:
        """Hashes, word codes (zeros follow shorter phrases) and counts of the phrases in ``codes``."""
        names, phrases, keys = [], [], []
        for size, starts, hashes in _possible(lang, codes, bits, LONGEST, LONGEST):
            found, first = np.unique(hashes, return_index=True)
            own = codes[starts[first, None] + np.arange(size)]
            names.append(found)
            phrases.append(np.pad(own, ((0, 0), (0, LONGEST - size))))
            keys.extend(own)
        times = [PhraseTrie(keys[i : i + most]).count(codes) for i in range(0, len(keys), most)]
        return [np.concatenate(names), np.concatenate(phrases), np.concatenate([np.zeros(0, np.int64), *times])]

    def add(sums: dict[str, list[np.ndarray]], held: dict[str, list[np.ndarray]]) -> None:
        for lang, texts in held.items():
            own = tally(lang, np.concatenate(texts))
            names, phrases, times = map(np.concatenate, zip(sums[lang], own, strict=True)) if lang in sums else own
            names, first, at = np.unique(names, return_index=True, return_inverse=True)
            sums[lang] = [names, phrases[first], np.bincount(at, times, len(names)).astype(np.int64)]

    def rows(sums: dict[str, list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, (_, phrases, times) in sums.items():
            ends = np.append(0, np.cumsum(np.count_nonzero(phrases, axis=1))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(phrases[phrases > 0].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(times), pa.string()), lists, pa.array(times)], [*KEY, "f"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, held, total = {}, defaultdict(list), 0
        for lang, codes in _flat(batches):
            held[lang].append(codes)
            total += len(codes)
            if total >= COUNTED_WORDS:
                add(sums, held)
                held, total = defaultdict(list), 0
                if sum(len(times) for *_, times in sums.values()) >= room:
                    yield from rows(sums)
                    sums = {}
        add(sums, held)
        yield from rows(sums)

    return coded.select("lang", "codes").mapInArrow(count, "lang string, phrase array<bigint>, f bigint")


def _spelled(phrases: DataFrame, coded: DataFrame) -> DataFrame:
    """Replace the word codes of ``phrase`` by the words, joined by spaces."""
    parts = phrases.select("lang", F.col("phrase").alias("codes"), F.posexplode("phrase").alias("place", "code"))
    wanted = parts.select("code").distinct()
    bits = _with_marks(_no_bits(), wanted.select(F.shiftrightunsigned("code", 64 - BUCKET_BITS).alias("bucket")))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["words"].flatten()
            codes = np.array([xxhash.xxh64_intdigest(word, 42) for word in words.to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([words.take(pa.array(_marked(codes, bits)))], ["word"])

    words = coded.select("words").mapInArrow(pick, "word string").withColumn("code", F.xxhash64("word"))
    words = attach_rows(words, wanted, ["code"]).distinct()
    texts = lookup(parts, words, ["code"]).groupBy("lang", "codes").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("words"))
    texts = texts.select("lang", F.col("codes").alias("phrase"), F.array_join("words.word", " ").alias("text"))
    return phrases.join(texts, KEY).drop("phrase").withColumnRenamed("text", "phrase")


def mine_collocations(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Words are lower-cased (A-Z) and parted by spaces and tabs; phrases of 2 to 5 words don't cross ``.,;:!?`` or line ends.
    ``a`` counts a phrase, overlaps included, and must reach ``least``; ``n`` counts all words of the language.  Cut after
    its first words, a phrase scores ``floor(1000 * a * n / (l * r))``, with ``l`` and ``r`` counting its two parts; its
    weakest cut counts, the first of equal ones.  A phrase that never stands outside a longer one is left out.  Equal scores
    are ordered by ``a`` descending, then by phrase.

    A null language is ``und`` and a null text is empty.  Repeated rows count each time; without words there are no rows.
    """
    texts = _texts(docs)
    bits = _frequent_buckets(texts, least, _no_bits(), 1)
    coded = _coded(texts, bits)
    with _few_rows_per_batch(docs.sparkSession):
        for size in range(2, LONGEST + 1):
            bits = _frequent_buckets(coded, least, bits, size)
        counted = _counts_by_task(coded, bits).groupBy(*KEY).agg(F.sum("f").alias("f"))
        found = runtime.cut_lineage(counted.filter(F.col("f") >= least))

    size, first = F.size("phrase"), F.col("k")
    cuts = found.filter(size > 1).select(*KEY, F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("left", F.slice("phrase", F.lit(1), first)).withColumn("right", F.slice("phrase", first + 1, size - first))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = lookup(cuts, found.select("lang", F.col("phrase").alias(part), F.col("f").alias(name)), ["lang", part])
    cuts = lookup(cuts, coded.groupBy("lang").agg(F.sum("n").alias("n")), ["lang"])
    a, l, r, n = (F.col(c).cast("decimal(19,0)") for c in "alrn")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * a * n, l * r)
    scored = cuts.groupBy(*KEY, "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("x"))

    longer = found.filter(size > 2)
    inside = [longer.select("lang", F.slice("phrase", F.lit(s), size - 1).alias("phrase"), F.col("f").alias("a")) for s in (1, 2)]
    scored = scored.join(inside[0].unionAll(inside[1]), [*KEY, "a"], "left_anti").select(*KEY, "a", "x.l", "x.r", "n", "x.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = scored.withColumn("rank", F.rank().over(order)).filter(F.col("rank") <= most).drop("rank")
    order = order.orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = _spelled(runtime.cut_lineage(best), coded).withColumn("rank", F.row_number().over(order).cast("bigint")).filter(F.col("rank") <= most)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")

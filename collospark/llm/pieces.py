"""SentencePiece BPE encoding and decoding by vectorised merge rounds.

The distinct words of a batch are laid out as one flat array of symbols.  Each round finds every word's best-ranked
pair of neighbours, merges it in all words at once and compacts the array, until no word has a pair left.  Words are
independent because no piece spans a word start (a run of the space mark before other characters).

Models must be BPE models with the identity normaliser, byte fallback and a space put before the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from collospark.llm.windows import slices

SPACE = "▁"
UNKNOWN_TEXT = " ⁇ "
NEVER = np.int64(1) << 62
CODE_POINTS = 0x110000
PAIR_BITS = 21
NO_SYMBOL = (1 << PAIR_BITS) - 1

# Distinct words whose ids a task remembers, and characters that it encodes at a time.
REMEMBERED_WORDS = 200_000
SLICE_CHARS = 500_000
# Rounds after which the few segments that still merge are finished one by one.
MOST_ROUNDS = 100


class PieceModel:
    """The tables of a model file: pieces, the pairs that merge into them, and the text of every id.

    A symbol is a piece's id, or for a character that is no piece the number of pieces plus its code point.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.size = size = model.get_piece_size()
        names = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        self.ids = ids = {name: i for i, name in enumerate(names) if not special[i]}
        spans = [n for n in ids if re.search(f"[^{SPACE}]{SPACE}", n)]
        if spans or not model.is_byte(model.piece_to_id("<0x00>")):
            raise ValueError(f"{path}: needs byte fallback and no piece across a word start, has {spans[:3]}")
        self.bos, self.eos, self.unknown = model.bos_id(), model.eos_id(), model.unk_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        self.char_ids = {ord(name): i for name, i in ids.items() if len(name) == 1}

        def symbol(part: str) -> int | None:
            return ids.get(part, size + ord(part) if len(part) == 1 else None)

        # Worse scores rank later; equal scores share a rank, so the leftmost pair wins.
        scores = np.array([model.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs, calm = {}, np.ones(size, bool)
        for name, i in ids.items():
            for cut in range(1, len(name)):
                left, right = symbol(name[:cut]), symbol(name[cut:])
                if left is not None and right is not None:
                    pairs[left << PAIR_BITS | right] = i
                    for part in (left, right):
                        if part < size and len(names[part]) > 1 and rank[part] >= rank[i]:
                            calm[part] = False
        self.pair_keys = np.array(sorted(pairs), np.int64)
        merged = np.array([pairs[k] for k in sorted(pairs)], np.int64)
        self.pair_values = rank[merged].astype(np.int64) << PAIR_BITS | merged
        # After merging into a calm piece no new pair ranks before the pairs like the one just merged.
        self.calm = calm

        self.neighbours = sorted({name[i : i + 2] for name in ids for i in range(len(name) - 1)})

        raw = {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        texts = [
            raw[i] if i in raw else (UNKNOWN_TEXT if model.is_unknown(i) else "" if special[i] else n.replace(SPACE, " ")).encode()
            for i, n in enumerate(names)
        ]
        self.is_byte = np.isin(np.arange(size), self.byte_ids)
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.text_sizes = np.array([len(t) for t in texts], np.int64)
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenated slices ``flat[start:start + size]``."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts with one model, remembering the ids of recent words."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.char_symbols = np.arange(CODE_POINTS, dtype=np.int64) + model.size
        self.char_symbols[list(model.char_ids)] = list(model.char_ids.values())
        # Characters inside longer pieces get a small number, and every two of them their pair and whether some piece
        # has them side by side.  Others never merge.
        inner = sorted(set("".join(model.neighbours)))
        self.char_number = np.zeros(CODE_POINTS, np.int32)
        self.char_number[[ord(c) for c in inner]] = np.arange(1, len(inner) + 1)
        symbols = np.concatenate([[NO_SYMBOL], self.char_symbols[[ord(c) for c in inner]]])
        self.char_pairs = self._pairs(np.repeat(symbols, len(symbols)), np.tile(symbols, len(symbols)))
        self.char_joins = np.zeros(len(self.char_pairs), bool)
        first, second = (self.char_number[[ord(n[i]) for n in model.neighbours]].astype(np.int64) for i in (0, 1))
        self.char_joins[first * len(symbols) + second] = True
        self._forget()
        self.space_run = self._space_run()

    def _space_run(self) -> int:
        """How many spaces become one piece at the start of a long run and leave the rest as it would be without them.

        That is the longest piece of spaces, if runs of all lengths up to twice as long bear it out; otherwise 0.
        """
        name = max((n for n in self.model.ids if not n.strip(SPACE)), key=len, default="")
        size, ends = len(name), ["", "a", "the", "\n"]
        if size < 2:
            return 0
        short = [SPACE * (2 * size + i) + end for i in range(size) for end in ends]
        ids, sizes = self._merged(short + [name + w for w in short])
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        same = all([self.model.ids[name], *a] == b.tolist() for a, b in zip(parts, parts[len(short) :], strict=False))
        return size if same else 0

    def _forget(self) -> None:
        self.words = _Numbers()
        self.ids = self.sizes = np.zeros(0, np.int64)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank and merged piece of neighbouring symbols, ``NEVER`` where they don't merge."""
        keys, table = left << PAIR_BITS | right, self.model.pair_keys
        if not len(table):
            return np.full(len(keys), NEVER)
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return np.where(table[at] == keys, self.model.pair_values[at], NEVER)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has.

        Spaces merge one after another from the left, so a long run of them is shortened first.
        """
        size = self.space_run
        if not size or not any(w.startswith(SPACE * 3 * size) for w in words):
            return self._merged(words)
        runs = np.array([max((len(w) - len(w.lstrip(SPACE))) // size - 2, 0) for w in words])
        ids, sizes = self._merged([w[n * size :] for w, n in zip(words, runs.tolist(), strict=True)])
        return np.insert(ids, np.repeat(np.cumsum(sizes) - sizes, runs), self.model.ids[SPACE * size]), sizes + runs

    def _merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        word_sizes = np.array([len(w) for w in words])
        points = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32)
        symbols, number = self.char_symbols[points], self.char_number[points].astype(np.int64)
        place, owner = np.arange(len(symbols)), np.repeat(np.arange(len(words)), word_sizes)
        # Characters that no piece has side by side part a word into segments that merge on their own.
        both = number[:-1] * (self.char_number.max() + 1) + number[1:]
        apart = ~self.char_joins[both] | (owner[1:] != owner[:-1])
        segment = np.concatenate([[0], np.cumsum(apart)])[: len(symbols)]
        pair = np.append(np.where(apart, NEVER, self.char_pairs[both]), NEVER)[: len(symbols)]
        done_place, done_symbol = [], []
        for step in count():
            if not len(symbols):
                break
            if step == MOST_ROUNDS:
                for own in np.split(np.arange(len(symbols)), np.flatnonzero(np.diff(segment)) + 1):
                    kept, merged = self._one_by_one(symbols[own])
                    done_place.append(place[own][kept])
                    done_symbol.append(merged)
                break
            starts = np.flatnonzero(np.concatenate([[True], segment[1:] != segment[:-1]]))
            lengths = np.diff(np.append(starts, len(segment)))
            best = np.minimum.reduceat(pair, starts) >> PAIR_BITS
            live = np.repeat(best < (NEVER >> PAIR_BITS), lengths)
            done_place.append(place[~live])
            done_symbol.append(symbols[~live])
            best = np.repeat(best, lengths)[live]
            symbols, place, segment, pair = symbols[live], place[live], segment[live], pair[live]
            if not len(symbols):
                break
            hits = np.flatnonzero(pair >> PAIR_BITS == best)
            new = np.concatenate([[True], segment[hits[1:]] != segment[hits[:-1]]])
            # Of touching hits every second one merges; a hit into a piece that isn't calm merges only if leftmost.
            run = np.flatnonzero(np.concatenate([[True], np.diff(hits) > 1]))
            odd = (np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))) % 2
            calm = self.model.calm[pair[hits] & ((1 << PAIR_BITS) - 1)]
            all_calm = np.logical_and.reduceat(calm, np.flatnonzero(new))
            all_calm = np.repeat(all_calm, np.diff(np.append(np.flatnonzero(new), len(hits))))
            hits = hits[new | all_calm & (odd == 0)]
            symbols[hits] = pair[hits] & ((1 << PAIR_BITS) - 1)
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            touched = np.zeros(len(symbols), bool)
            touched[hits] = True
            symbols, place, segment, pair, touched = (x[keep] for x in (symbols, place, segment, pair, touched))
            again = np.flatnonzero(touched | np.append(touched[1:], False))
            last = again == len(symbols) - 1
            pair[again[last]] = NEVER
            again = again[~last]
            fresh = self._pairs(symbols[again], symbols[again + 1])
            pair[again] = np.where(segment[again] == segment[again + 1], fresh, NEVER)
        place, symbols = np.concatenate(done_place or [place]), np.concatenate(done_symbol or [symbols])
        order = np.argsort(place, kind="stable")
        return self._bytes_of_unknown(symbols[order], owner[place[order]], len(words))

    def _one_by_one(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the best pair of one segment again and again: the places left and their symbols.

        A heap finds it.  This is for long runs such as ``####``, where each merge may decide the next.
        """
        symbols, known = symbols.tolist(), {}

        def pair(i: int, j: int) -> tuple[int, int, int, int, int] | None:
            both = symbols[i], symbols[j]
            if both not in known:
                known[both] = int(self._pairs(np.array(both[:1]), np.array(both[1:]))[0])
            return (known[both] >> PAIR_BITS, i, j, *both) if known[both] < NEVER else None

        size = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [p for i in range(size - 1) if (p := pair(i, i + 1))]
        heapify(heap)
        while heap:
            _, i, j, left, right = heappop(heap)
            if symbols[i] != left or symbols[j] != right or after[i] != j:
                continue
            symbols[i], symbols[j], after[i] = known[left, right] & ((1 << PAIR_BITS) - 1), None, after[j]
            if after[i] < size:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < size and (p := pair(a, b)):
                    heappush(heap, p)
        kept = [i for i, s in enumerate(symbols) if s is not None]
        return np.array(kept), np.array([symbols[i] for i in kept], np.int64)

    def _bytes_of_unknown(self, symbols: np.ndarray, owner: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        unknown = np.flatnonzero(symbols >= self.model.size)
        if len(unknown):
            encoded = [chr(c).encode("utf-8", "replace") for c in (symbols[unknown] - self.model.size).tolist()]
            sizes = np.ones(len(symbols), np.int64)
            sizes[unknown] = [len(e) for e in encoded]
            spread = np.repeat(symbols >= self.model.size, sizes)
            symbols, owner = np.repeat(symbols, sizes), np.repeat(owner, sizes)
            symbols[spread] = self.model.byte_ids[np.frombuffer(b"".join(encoded), np.uint8)]
        return symbols, np.bincount(owner, minlength=words)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, with begin and end ids, as little-endian unsigned 32-bit integers."""
        split = re.compile(f"{SPACE}+[^{SPACE}]*").findall
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        known, number = len(self.words), self.words.__getitem__
        found = [split(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        found = [np.fromiter(map(number, words), np.int64, len(words)) for words in found]
        if len(self.words) > known:
            ids, sizes = self.merge(list(islice(self.words, known, None)))
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        starts, out = np.cumsum(self.sizes) - self.sizes, []
        for at in found:
            ids = _gather(self.ids, starts[at], self.sizes[at])
            out.append(np.concatenate([[self.model.bos], ids, [self.model.eos]]).astype("<u4"))
        return out


def decode_ids(model: PieceModel, ids: np.ndarray) -> str:
    """The text of ``ids``: one leading space goes, and bytes that form no character become U+FFFD each."""
    ids = ids.astype(np.int64)
    sizes = model.text_sizes[ids]
    raw = _gather(model.text_bytes, model.text_starts[ids], sizes).tobytes()
    shown = ids[sizes > 0]
    spaced = len(shown) and shown[0] != model.unknown and not model.is_byte[shown[0]] and raw.startswith(b" ")
    gone = int(bool(spaced))
    raw = raw[gone:]
    # Ids without text, such as control ids, end a run of bytes.
    ends = np.unique(np.cumsum(sizes)[sizes == 0]) - gone
    cuts = [0, *ends[(ends > 0) & (ends < len(raw))].tolist(), len(raw)]
    return "".join(_characters(raw[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))


def _characters(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", raw.decode("utf-8", "surrogateescape"))


def encode_documents(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text: ``doc_id, n_tokens, ids``, exactly as the sentencepiece library does.

    ``ids`` packs all ids, begin and end included, as little-endian unsigned 32-bit integers, the layout of token
    shards.  A null or empty text has just the two.  One row per input row, whatever its ``doc_id``.
    """
    model = PieceModel(model_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            for part in slices(texts, SLICE_CHARS):
                ids = encoder.encode(texts[part])
                named = batch["doc_id"].slice(part.start, part.stop - part.start)
                columns = [named, pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    return docs.selectExpr("doc_id", "cast(text as string) text").mapInArrow(
        encode, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens bigint, ids binary"
    )


def decode_documents(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode the rows of ``encode_documents``: adds ``text``.  Null ids decode to the empty text."""
    model = PieceModel(model_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decode_ids(model, np.frombuffer(i or b"", "<u4")) for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    rows = encoded.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(decode, f"doc_id {dict(rows.dtypes)['doc_id']}, n_tokens bigint, ids binary, text string")

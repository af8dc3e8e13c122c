"""Packed sequences: every id once, without gaps, nearly without padding."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from collospark.llm.packing import SETTLED, ByteEncoder, pack_documents, place_lengths

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR names no folder with the model")


def test_placing_lengths():
    assert place_lengths({}, 8) == ({}, 0)
    for seed in range(100):
        rng = random.Random(seed)
        counts = {n: rng.choice([1, 3, 50]) for n in rng.sample(range(1, 32), rng.randint(1, 31))}
        runs, sequences = place_lengths(counts, 32)
        total = sum(n * length for length, n in counts.items())
        assert sequences == -(-total // 32)
        # A length's runs for the same start end where the next one begins or where its pieces are all placed.
        cells = defaultdict(int)
        for length, own in runs.items():
            ends = defaultdict(list)
            for rank, start, part, sequence, offset in own:
                ends[start].append((rank, part, sequence, offset))
            todo = {(rank, 0) for rank in range(counts[length])}
            while todo:
                rank, start = todo.pop()
                first, part, sequence, offset = max(r for r in ends[start] if r[0] <= rank)
                for place in range(offset, offset + part):
                    cells[sequence + rank - first, place] += 1
                if start + part < length:
                    todo.add((rank, start + part))
        assert len(cells) == total and set(cells.values()) == {1}
        fills = Counter(sequence for sequence, _ in cells)
        assert all((s, fills[s] - 1) in cells for s in fills)


def test_same_ids_as_the_library():
    encoder, rng = ByteEncoder(MODEL), random.Random(5)
    chars = [chr(c) for c in range(0x10000) if SETTLED.fullmatch(chr(c))]
    for _ in range(500):
        text = "".join(rng.choice([rng.choice(chars), rng.choice(" \n\t\x1c\x85\xa0'stb1.")]) for _ in range(50)) + "<|endoftext|>"
        assert SETTLED.fullmatch(text)
        assert encoder.encode(text).tolist() == [*encoder.exact.encode(text, add_special_tokens=False).ids, 0]


def test_documents(make_docs, odd_rows):
    rng = random.Random(1)
    rows = [*odd_rows, *((100 + i, "word " * rng.randint(0, 900), "s") for i in range(300))]
    rows += [(1000 + i, "of one length", "s") for i in range(400)]
    got = pack_documents(make_docs(rows).repartition(7), MODEL, size=128).collect()
    library, documents, sequences = Tokenizer.from_file(MODEL), defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length and r.length > 0
        documents[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc, ids in {r[0]: [*library.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}.items():
        copies = sum(r[0] == doc for r in rows)
        pieces = Counter(documents[doc])
        if copies == 1:
            assert b"".join(p for _, p in sorted(documents[doc])) == np.array(ids, "<u4").tobytes()
        assert sum(len(p) * n for (_, p), n in pieces.items()) == 4 * len(ids) * copies
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1].tolist()] and ends[-1] <= 128
    assert 128 * len(sequences) - sum(r.length for r in got) < 128
    assert pack_documents(make_docs([]), MODEL).count() == 0

"""Finding licence texts: MinHash bands retrieve templates, exact containment of word shingles verifies them.

Every stretch of a document as long as a template is a window.  A window's signature is the smallest value of each of
several hashes of its shingles; one equal value (a band of one row) makes the template a candidate.  A window that holds
80% of a template's shingles has a Jaccard similarity of at least 2/3, so ``BANDS`` bands miss it with a
probability of at most ``(1/3) ** BANDS``, about one in 20,000.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from collospark.llm.windows import scrambled, sliding, slices, window_hashes, word_codes

BANDS = 9
SHINGLE = 5
SLICE_BYTES = 1_000_000

# Common licence notices and the usual opening or notice of public licences.
GNU = (
    "This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
    "by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
TEMPLATES = {
    "MIT notice": "Released under the MIT License.",
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-4.0 notice": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "all rights reserved": "All rights reserved.",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
    "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
    "applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    "GPL-2.0": GNU.format(what="program", name="General Public License", version="2"),
    "GPL-3.0": GNU.format(what="program", name="General Public License", version="3"),
    "LGPL-2.1": GNU.format(what="library", name="Lesser General Public License", version="2.1"),
    "LGPL-3.0": GNU.format(what="library", name="Lesser General Public License", version="3"),
    "AGPL-3.0": GNU.format(what="program", name="Affero General Public License", version="3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International",
    "CC-BY-NC-4.0": "Creative Commons Attribution-NonCommercial 4.0 International",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
}


def _words(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z) without punctuation around them; places count all words of the text."""
    return [w.strip(b".,;:!?()[]\"'") for w in text.lower().split()]


class _Template:
    def __init__(self, name: str, text: str):
        codes = word_codes(_words(text.encode()))
        self.name, self.n_words, self.shingle = name, len(codes), min(SHINGLE, len(codes))
        hashes = window_hashes(codes, self.shingle)
        self.shingles, self.span = np.unique(hashes), len(hashes)
        self.least = [scrambled(hashes ^ seed).min() for seed in _seeds()]


def _seeds() -> np.ndarray:
    return scrambled(np.arange(1, BANDS + 1, dtype=np.uint64))


def _scan(texts: list[bytes], templates: list[_Template], containment: float) -> list[list[dict]]:
    """The matches in each text.

    The texts are laid end to end in one array, and windows are verified on the shingles of their own text alone.
    """
    words = [_words(t) for t in texts]
    codes = word_codes([w for own in words for w in own])
    ends = np.cumsum([len(own) for own in words])
    found: list[list[dict]] = [[] for _ in texts]
    for size in {t.shingle for t in templates}:
        hashes = window_hashes(codes, size)
        own = [t for t in templates if t.shingle == size]
        near: dict[str, list[np.ndarray]] = {t.name: [np.zeros(0, np.int64)] for t in own}
        for band, seed in enumerate(_seeds()):
            mixed = scrambled(hashes ^ seed)
            for t in own:
                padded = np.append(mixed, np.full(t.span - 1, ~np.uint64(0)))
                near[t.name].append(np.flatnonzero(sliding(padded, t.span, np.minimum) == t.least[band]))
        for t in own:
            for start in np.unique(np.concatenate(near[t.name])).tolist():
                text = int(np.searchsorted(ends, start, "right"))
                stop = min(start + t.span, int(ends[text]) - size + 1)
                share = float(np.isin(t.shingles, hashes[start:stop]).mean()) if stop > start else 0.0
                if share >= containment:
                    place = start - (int(ends[text - 1]) if text else 0)
                    found[text].append({"license": t.name, "start": place, "n_words": t.n_words, "containment": share})
    return [_fullest(matches) for matches in found]


def _fullest(matches: list[dict]) -> list[dict]:
    """Of overlapping matches, of one template or several, the fullest alone; of equal ones the longer, then the first."""
    kept: list[dict] = []
    starts: list[int] = []
    for m in sorted(matches, key=lambda m: (-m["containment"], -m["n_words"], m["start"], m["license"])):
        at = bisect(starts, m["start"])
        after = at == len(kept) or m["start"] + m["n_words"] <= starts[at]
        if after and (not at or kept[at - 1]["start"] + kept[at - 1]["n_words"] <= m["start"]):
            starts.insert(at, m["start"])
            kept.insert(at, m)
    return kept


def find_licenses(docs: DataFrame, templates: Mapping[str, str] | None = None, containment: float = 0.8) -> DataFrame:
    """Scan every whole text for licence templates (name to text).

    Returns one row per document: ``doc_id`` and ``matches``, a list of ``license, start, n_words, containment`` with
    the first word of the match (from 0), the template's length and the share of its five-word shingles found there.
    Templates of fewer words are one shingle.  Of overlapping matches the fullest counts, so licences that share most of
    their notice are told apart.  Texts without a match, null ones included, have an empty list.
    """
    wanted = [_Template(name, text) for name, text in (templates or TEMPLATES).items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(
            pa.struct([("license", pa.string()), ("start", pa.int64()), ("n_words", pa.int64()), ("containment", pa.float64())])
        )
        for batch in batches:
            texts = [(t or "").encode() for t in batch["text"].to_pylist()]
            for part in slices(texts, SLICE_BYTES):
                found = _scan(texts[part], wanted, containment)
                named = batch["doc_id"].slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([named, pa.array(found, kind)], ["doc_id", "matches"])

    matches = "array<struct<license string, start bigint, n_words bigint, containment double>>"
    rows = docs.selectExpr("doc_id", "cast(text as string) text")
    return rows.mapInArrow(scan, f"doc_id {dict(docs.dtypes)['doc_id']}, matches {matches}")

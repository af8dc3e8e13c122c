"""Counts and shares that describe a text, computed once for classifiers and rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from collospark.llm.windows import window_hashes

SYMBOLS = list(b"#*$%&|<>")
REPEAT_WORDS = 8
STRETCH = 100
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = [
    "word_length",
    "symbol_share",
    "upper_share",
    "mark_share",
    "digit_share",
    "distinct_share",
    "dup_line_share",
    "repeat_share",
    "line_words",
]
SCHEMA = StructType([StructField(n, LongType()) for n in COUNTS] + [StructField(n, DoubleType()) for n in SHARES])


def repeated_words(words: list[bytes]) -> int:
    """Words covered by 8-word windows that occur at least twice in the text."""
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = window_hashes(codes, REPEAT_WORDS)
    if len(windows) < 2:
        return 0
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    cover = np.bincount(starts, minlength=len(words) + 1) - np.bincount(starts + REPEAT_WORDS, minlength=len(words) + 1)
    return int(np.count_nonzero(np.cumsum(cover)))


def measure(text: bytes) -> tuple[float, ...]:
    """The values of ``SCHEMA`` for one text; shares of nothing are 0."""
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), [line for line in text.split(b"\n") if line and not line.isspace()]
    n = len(words)
    chars = len(text) - int(count[0x80:0xC0].sum() + count[9:14].sum() + count[32])
    symbols, again = int(count[SYMBOLS].sum()), len(lines) - len(set(lines))
    repeats = repeated_words(words)
    # Long texts repeat words anyway, so distinct words are counted within short stretches.
    distinct = sum(len(set(words[i : i + STRETCH])) for i in range(0, n, STRETCH))
    upper, digits = int(count[65:91].sum()), int(count[48:58].sum())
    per_char, per_word, per_line = max(chars, 1), max(n, 1), max(len(lines), 1)
    shares = [chars / per_word, symbols / per_char, upper / per_char, int(count[33]) / per_char, digits / per_char]
    shares += [distinct / per_word, again / per_line, repeats / per_word, n / per_line]
    return (n, chars, symbols, again, repeats, *map(float, shares))


@F.arrow_udf(SCHEMA)
def text_statistics(texts: pa.Array) -> pa.Array:
    """A struct of counts and shares of each whole text; a null text counts as empty."""
    rows = [measure((t or "").encode()) for t in texts.to_pylist()]
    values = list(zip(*rows, strict=True)) if rows else [()] * len(SCHEMA)
    kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(SHARES)
    arrays = [pa.array(v, k) for v, k in zip(values, kinds, strict=True)]
    return pa.StructArray.from_arrays(arrays, SCHEMA.names)

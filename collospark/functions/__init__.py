"""Column expressions used by the operators: tokens, word tests, scores, report text."""

from collospark.functions.scoring import (
    is_non_negative,
    nan_to_null,
    npmi,
    pmi,
    report_line,
    share,
)
from collospark.functions.text import (
    HEBREW_STOP_WORDS,
    HEBREW_WORD,
    decade_of,
    full_match,
    ngram_tokens,
    strict_int,
    tab_fields,
)

__all__ = [
    "HEBREW_STOP_WORDS", "HEBREW_WORD", "decade_of", "full_match", "is_non_negative", "nan_to_null",
    "ngram_tokens", "npmi", "pmi", "report_line", "share", "strict_int", "tab_fields",
]

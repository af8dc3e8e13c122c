"""Column expressions for corpus text: field splitting, tokens and word tests.

Everything here returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it runs inside whole-stage code generation and never calls into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One word of the default alphabet: Hebrew letters alef (U+05D0) to tav (U+05EA).
# Final letter forms lie inside that range; vowel points, geresh, gershayim,
# maqaf and the Yiddish ligatures lie outside it.
HEBREW_WORD = "[א-ת]+"

# The default stop-word list of the Hebrew 2-gram analysis: 150 exact strings,
# in their standard order.  Fifteen of them are marks or digits that the
# alphabet test already rejects.
HEBREW_STOP_WORDS = (
    '״', '׳', 'של', 'רב', 'פי', 'עם', 'עליו', 'עליהם', 'על', 'עד', 'מן', 'מכל', 'מי', 'מהם', 'מה', 'מ',
    'למה', 'לכל', 'לי', 'לו', 'להיות', 'לה', 'לא', 'כן', 'כמה', 'כלי', 'כל', 'כי', 'יש', 'ימים', 'יותר',
    'יד', 'י', 'זה', 'ז', 'ועל', 'ומי', 'ולא', 'וכן', 'וכל', 'והיא', 'והוא', 'ואם', 'ו', 'הרבה', 'הנה',
    'היו', 'היה', 'היא', 'הזה', 'הוא', 'דבר', 'ד', 'ג', 'בני', 'בכל', 'בו', 'בה', 'בא', 'את', 'אשר', 'אם',
    'אלה', 'אל', 'אך', 'איש', 'אין', 'אחת', 'אחר', 'אחד', 'אז', 'אותו', '־', '^', '?', ';', ':', '1', '.',
    '-', '*', '"', '!', 'שלשה', 'בעל', 'פני', ')', 'גדול', 'שם', 'עלי', 'עולם', 'מקום', 'לעולם', 'לנו',
    'להם', 'ישראל', 'יודע', 'זאת', 'השמים', 'הזאת', 'הדברים', 'הדבר', 'הבית', 'האמת', 'דברי', 'במקום', 'בהם',
    'אמרו', 'אינם', 'אחרי', 'אותם', 'אדם', '(', 'חלק', 'שני', 'שכל', 'שאר', 'ש', 'ר', 'פעמים', 'נעשה', 'ן',
    'ממנו', 'מלא', 'מזה', 'ם', 'לפי', 'ל', 'כמו', 'כבר', 'כ', 'זו', 'ומה', 'ולכל', 'ובין', 'ואין', 'הן',
    'היתה', 'הא', 'ה', 'בל', 'בין', 'בזה', 'ב', 'אף', 'אי', 'אותה', 'או', 'אבל', 'א',
)

TAB = "\t"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tab_fields(value: str | Column) -> Column:
    """All tab-separated fields of a line, empty ones included."""
    return F.split(col(value), TAB, -1)


def ngram_tokens(ngram: str | Column) -> Column:
    """Tokens of an n-gram: trailing spaces dropped, then split on single spaces.

    A leading or doubled space leaves an empty token, so such n-grams never
    have exactly two tokens.  Only U+0020 is trimmed.
    """
    return F.split(F.rtrim(col(ngram)), " ", -1)


def two_tokens(ngram: str | Column) -> tuple[Column, Column, Column]:
    """The first and last token of an n-gram, and whether it has exactly these two (see ``ngram_tokens``).

    They are cut from the text without listing its tokens, so tests on them stay cheap however often they repeat.
    """
    text = F.rtrim(col(ngram))
    first, last = F.substring_index(text, " ", 1), F.substring_index(text, " ", -1)
    return first, last, F.octet_length(first) + F.octet_length(last) + 1 == F.octet_length(text)


def full_match(c: str | Column, pattern: str) -> Column:
    """True when the whole string matches ``pattern``.

    ``\\A`` and ``\\z`` anchor at the true ends of the string; ``$`` would also
    accept a final line break.
    """
    return col(c).rlike(r"\A(?:" + pattern + r")\z")


def decade_of(year: str | Column) -> Column:
    """Decade bucket of a year: 1990..1999 give 1990; the remainder keeps the year's sign."""
    y = col(year)
    return y - y % 10


def integer(text: Column, type_name: str) -> Column:
    """Text as an integer type; null unless it is digits alone, with an optional sign, in the type's range."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(type_name))


def strict_int(text: Column, type_name: str, what: str) -> Column:
    """Cast text to an integer type, failing the query on text that is not an integer."""
    parsed = integer(text, type_name)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit(f"malformed {what}: "), F.coalesce(text, F.lit("<missing>"))))
    )

"""Column expressions for association scores and report text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from collospark.functions.text import col


def _defined(c12: Column, n: Column) -> Column:
    # log10(c12 / n) is 0 at c12 = n and undefined at c12 = 0: no score there.
    return (c12 > 0) & (c12 < n)


def pmi(c12, c1, c2, n) -> Column:
    """Base-10 pointwise mutual information of a pair; null when 0 = c12 or c12 = n.

    The two marginals are subtracted smaller first, so the result does not
    depend on which of them is called first and which second.
    """
    c12, c1, c2, n = map(col, (c12, c1, c2, n))
    value = F.log10(c12) + F.log10(n) - F.log10(F.least(c1, c2)) - F.log10(F.greatest(c1, c2))
    return F.when(_defined(c12, n), value)


def npmi(c12, c1, c2, n) -> Column:
    """Normalized PMI, ``pmi / -log10(c12 / n)``, in [-1, 1]; null where PMI is."""
    c12, c1, c2, n = map(col, (c12, c1, c2, n))
    return F.when(_defined(c12, n), pmi(c12, c1, c2, n) / -F.log10(c12 / n))


def is_non_negative(c12, c1, c2, n) -> Column:
    """Exact sign test of a score: ``c12 * n >= c1 * c2`` in 38-digit integers.

    The floating-point score of an independent pair can land a hair on either
    side of zero; the integer test cannot.
    """
    big = "decimal(38,0)"
    c12, c1, c2, n = map(col, (c12, c1, c2, n))
    return (c12.cast(big) * n.cast(big)) >= (c1.cast(big) * c2.cast(big))


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def share(value, total) -> Column:
    """``value / total``, null when the total is zero or null."""
    value, total = col(value), col(total)
    return F.when(total != 0, value / total)


def report_line(decade="decade", npmi_col="npmi", w1="w1", w2="w2") -> Column:
    """One report line: ``1990-1999<TAB><TAB>nmpi = 0.81196<TAB><TAB>w1 w2<TAB>``.

    The score is rounded half-up to five places and printed in Java's shortest
    form (``1.0``, ``5.0E-4``); ``nmpi`` is the label the report format uses.
    """
    d = col(decade)
    return F.concat(
        d.cast("string"), F.lit("-"), (d + 9).cast("string"),
        F.lit("\t\tnmpi = "), F.round(col(npmi_col), 5).cast("string"),
        F.lit("\t\t"), col(w1), F.lit(" "), col(w2), F.lit("\t"),
    )

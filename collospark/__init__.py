"""Collocation extraction on Spark.

Finds the word pairs that occur together more often than chance predicts in
yearly 2-gram counts, decade by decade, scored by normalized pointwise mutual
information (NPMI) and kept by an absolute and a per-decade relative
threshold.  Every step is a DataFrame-to-DataFrame function; ``plans`` chains
them into restartable jobs and ``streaming`` keeps counts current as
deliveries arrive.
"""

from collospark.plans.pipeline import extract_collocations, run_extraction

__all__ = ["extract_collocations", "run_extraction"]

"""Operators that prepare training text: deduplication, classifiers, mixing and tokenization.

Each operator takes a documents DataFrame with at least ``doc_id`` and ``text`` and reads only the columns it
names, so further columns, whatever they are called, never clash.  A null text counts as empty.
"""

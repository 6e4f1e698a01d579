"""Exact substring deduplication using a suffix array built by distributed merge sort.

Based on Bingmann, Sanders and Schimek, "Communication-efficient string sorting" (2020): tasks sort
their suffixes into runs, range-partition them on shared splitters and shuffle them front-coded.
Loser trees then merge each partition's runs without comparing known common prefixes again.

The suffix array is sparse, but the results are exact. Each substring of the target length contains
an anchor chosen only by its content, so identical substrings have matching anchors and only the
suffixes starting at anchors need to be sorted.
"""

from swelter.llm.suffixes.dedup import remove_repeats

__all__ = ["remove_repeats"]

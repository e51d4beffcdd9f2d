"""Operators Spark lacks: the ordered settlement fold and a skew-safe running scan.

``fold`` holds the settlement step (scalar and vectorised), ``settle`` runs it
over hash-partitioned, sorted Arrow batches, ``split`` deals accounts that are too
large for one task over several, and ``scan`` computes running
positions, maxima and previous values per key over range partitions.
"""

"""Preparation of text corpora for language-model training.

Each module holds one operator over DataFrames and the job that applies it to a
corpus folder: mixing (:mod:`mixing`), toxicity scores (:mod:`toxicity`), page
text extraction (:mod:`extraction`), sequence packing (:mod:`packing`),
near-duplicates by SimHash (:mod:`simhash`), repeated sentence runs
(:mod:`sentences`), repeated byte strings (:mod:`substrings`), quality scores
(:mod:`quality`), exact duplicates (:mod:`exact`), near-duplicate embeddings
(:mod:`vectors`), quality rules (:mod:`rules`), hard negatives (:mod:`negatives`)
and word use by source (:mod:`divergence`). :mod:`frames` holds what they share.
"""

"""Fragment-based search, clustering and selection of structures.

In this package, an id's fragment set consists of its distinct fragment keys across all sources.
Similarity is the Jaccard (Tanimoto) index: intersection size divided by union size.
"""

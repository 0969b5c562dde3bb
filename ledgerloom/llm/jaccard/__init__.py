"""Exact Jaccard similarity self-join of documents on their word shingles, using parity sketches.

`sketches` builds the parity sketches for each text, `candidates` groups documents that share a sketch segment,
`tiles` links documents that are similar to a common centre, `cells` finds the remaining links, and `join`
orchestrates these steps.
"""

"""Reference implementations of vocabulary fitting and brute-force nearest-neighbor search."""

import heapq
from collections import Counter


def count_document_frequencies(term_lists):
    return Counter(term for terms in term_lists for term in set(terms))


class FittedVocabulary:
    """A vocabulary fitted on lists of terms."""

    def __init__(self, term_lists, min_df, max_pct=100, by_mean=False):
        term_lists = list(term_lists)
        self.size, self.by_mean = len(term_lists), by_mean
        self.documents = count_document_frequencies(term_lists)
        self.occurrences = Counter(term for terms in term_lists for term in terms)
        self.terms = {
            term
            for term, doc_freq in self.documents.items()
            if doc_freq >= min_df and 100 * doc_freq <= max_pct * self.size
        }

    def encode(self, terms):
        return frozenset(
            term
            for term, term_freq in Counter(terms).items()
            if term in self.terms
            and (not self.by_mean or term_freq * self.size >= self.occurrences[term])
        )


def distance(a, b):
    intersection = len(a & b)
    union = len(a) + len(b) - intersection
    return (union - intersection) / union if union else 0.0


def nearest(query, examples, k=15):
    """Return (distance, id, label) for the k (id, label, set) examples nearest by Jaccard distance."""
    return heapq.nsmallest(
        k, ((distance(query, terms), i, label) for i, label, terms in examples)
    )


def tally(labels):
    return sorted(Counter(labels).items(), key=lambda entry: (-entry[1], entry[0]))


def vote(neighbors):
    return tally(label for *_, label in neighbors)[0][0] if neighbors else None

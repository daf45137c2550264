"""A BM25 inverted index over the token IDs of one shard's documents (Robertson and Zaragoza, 2009)."""

import numpy as np

from tillwright.llm.arrays import concat_ranges, find_run_offsets

# Standard BM25 defaults for term frequency saturation (k1) and document length normalization (b).
_K1, _B = 1.2, 0.75


class Bm25Index:
    """Inverted index mapping each term to its postings list of documents and term frequencies."""

    def __init__(self, ids: np.ndarray, doc_offsets: np.ndarray):
        doc_lengths = np.diff(doc_offsets)
        self._size = len(doc_lengths)
        doc_bits = self._size.bit_length()
        key_type = (
            np.uint32 if int(ids.max()).bit_length() + doc_bits <= 32 else np.uint64
        )
        keys = ids.astype(key_type) << key_type(doc_bits) | np.repeat(
            np.arange(self._size, dtype=key_type), doc_lengths
        )
        keys.sort()
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        self._documents = keys & key_type(2**doc_bits - 1)
        self._frequencies = np.diff(run_offsets)
        self._term_bounds = np.searchsorted(
            keys >> key_type(doc_bits), np.arange(int(ids.max()) + 2, dtype=key_type)
        )
        self._holders = np.diff(self._term_bounds)
        self._idf = np.log1p((self._size - self._holders + 0.5) / (self._holders + 0.5))
        self._saturation = _K1 * (1 - _B + _B * doc_lengths / doc_lengths.mean())

    def telling_terms(self, ids: np.ndarray, top_k: int) -> np.ndarray:
        """Return an indexed document's ``top_k`` terms by TF-IDF, ranking terms found in no other document last."""
        ids = np.sort(ids)
        run_offsets = find_run_offsets(ids)
        terms = ids[run_offsets[:-1]]
        weights = (
            np.sqrt(np.diff(run_offsets))
            * self._idf[terms]
            * (self._holders[terms] > 1)
        )
        return terms[np.argsort(-weights, kind="stable")[:top_k]]

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Compute each document's BM25 score for a query of distinct terms, reading only those terms' postings."""
        doc_freqs = self._holders[terms]
        posting_indices = concat_ranges(self._term_bounds[terms], doc_freqs)
        doc_indices = self._documents[posting_indices].astype(np.int64)
        term_freqs = self._frequencies[posting_indices]
        numerators = np.repeat(self._idf[terms] * (_K1 + 1), doc_freqs) * term_freqs
        return np.bincount(
            doc_indices,
            numerators / (term_freqs + self._saturation[doc_indices]),
            self._size,
        )

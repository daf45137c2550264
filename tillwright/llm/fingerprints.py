"""Document fingerprints from prefix arrays of polynomial hashes (Karp and Rabin, 1987).

Entry i of a prefix array is the hash of the first i code points. Any span's hash can be computed from two entries, so
span comparison takes constant time and the longest common extension of two positions can be found by binary search.

Three 31-bit primes give a 93-bit hash. The bases are fixed so fingerprints can be stored and compared across runs;
they resist accidental collisions but not adversarial ones. All operations are map-only (no shuffle) and need 12 bytes
per code point of the longest row. Null texts are treated as empty, and each input row produces one result.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.arrays import lengths_to_offsets, to_code_points
from tillwright.llm.tasks import Columns, whole_text, with_computed_columns

# The three largest primes below 2**31, and an arbitrary base for each.
PRIMES = (2147483647, 2147483629, 2147483587)
BASES = (1583458089, 972663749, 1327217885)

_MODULI = np.array(PRIMES, np.uint64)[:, None]
_BLOCK_SIZE = 2**15


def fingerprint(docs: DataFrame, compare_with: Sequence[str] = ()) -> DataFrame:
    """Add a ``fingerprint`` column: 32 hex digits encoding the length and hashes of the full ``text``.

    For each text column NAME in ``compare_with``, also add ``NAME_fingerprint``; ``NAME_prefix`` and ``NAME_suffix``,
    the lengths in code points of the non-overlapping prefix and suffix it shares with ``text``; and ``NAME_likeness``,
    their sum divided by the longer text's length. This similarity is 1 only for equal texts, including two empty ones.
    """
    comparison_schema = "`{0}_fingerprint` string, `{0}_prefix` long, `{0}_suffix` long, `{0}_likeness` double"
    schema = ", ".join(
        ["fingerprint string", *map(comparison_schema.format, compare_with)]
    )
    return with_computed_columns(
        docs, _compare, schema, whole_text(), *map(whole_text, compare_with)
    )


def with_common_extensions(
    df: DataFrame, other: str = "other", starts: str = "starts"
) -> DataFrame:
    """Add ``extensions``: the longest common extension of ``text`` and ``other`` at each offset pair in ``starts``.

    ``starts`` is an array of structs, each holding zero-based code point offsets into ``text`` and ``other``. Two spans
    of length n are equal if and only if their extension is at least n. A null or out-of-range offset yields 0, and a
    null array yields an empty array.
    """
    return with_computed_columns(
        df,
        _compute_extensions,
        "extensions array<long>",
        whole_text(),
        whole_text(other),
        F.col(starts),
    )


class PrefixHashes:
    """Prefix hash arrays over concatenated texts. All methods take arrays of offsets into the concatenation."""

    def __init__(self, texts: Sequence[str]):
        self.bounds = lengths_to_offsets([len(text) for text in texts])
        joined = "".join(texts)
        self._prefixes = np.zeros((len(PRIMES), len(joined) + 1), np.uint32)
        for start in range(0, len(joined), _BLOCK_SIZE):
            coefficients = to_code_points(
                joined[start : start + _BLOCK_SIZE]
            ) + np.uint64(1)
            for prefixes, powers, base, prime in zip(
                self._prefixes, _build_power_table(1), BASES, PRIMES
            ):
                sums = _fast_mod(
                    np.cumsum(
                        _fast_mod(coefficients * powers[: len(coefficients)], prime)
                    ),
                    prime,
                )
                shifted = sums * np.uint64(pow(base, start, prime)) + prefixes[start]
                prefixes[start + 1 : start + 1 + len(coefficients)] = _fast_mod(
                    shifted, prime
                )

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return position-independent hashes of the spans, with one row per prime."""
        raw_hashes = (
            self._prefixes[:, starts + lengths] + _MODULI - self._prefixes[:, starts]
        ) % _MODULI
        return (
            raw_hashes
            * _build_power_table(-1)[:, starts % _BLOCK_SIZE]
            % _MODULI
            * _build_power_table(-_BLOCK_SIZE)[:, starts // _BLOCK_SIZE]
            % _MODULI
        )

    def spans_equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        return (
            self.span_hashes(left, lengths) == self.span_hashes(right, lengths)
        ).all(axis=0)

    def extensions(
        self,
        left: np.ndarray,
        right: np.ndarray,
        max_lengths: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return the longest common extension of each offset pair, capped at ``max_lengths``.

        The matching spans start at the offsets, or end at them if ``backwards`` is true.
        """
        low = np.zeros_like(max_lengths)
        high = max_lengths
        while (low < high).any():
            middle = (low + high + 1) // 2
            equal = self.spans_equal(
                left - middle * backwards, right - middle * backwards, middle
            )
            low = np.where(equal, middle, low)
            high = np.where(equal, high, middle - 1)
        return low

    def fingerprints(self, starts: np.ndarray, lengths: np.ndarray) -> list[str]:
        components = np.vstack(
            [lengths.astype(np.uint64), self.span_hashes(starts, lengths)]
        ).T.astype(">u4")
        return [row.tobytes().hex() for row in components]


def _compare(*columns: pa.Array) -> Columns:
    hashes = PrefixHashes([text for column in columns for text in column.to_pylist()])
    start, *other_starts = hashes.bounds[:-1].reshape(len(columns), -1)
    length, *other_lengths = np.diff(hashes.bounds).reshape(len(columns), -1)
    result = [hashes.fingerprints(start, length)]
    for other_start, other_length in zip(other_starts, other_lengths):
        min_length = np.minimum(length, other_length)
        max_length = np.maximum(length, other_length)
        prefix = hashes.extensions(start, other_start, min_length)
        suffix = hashes.extensions(
            start + length,
            other_start + other_length,
            min_length - prefix,
            backwards=True,
        )
        similarity = np.where(
            max_length > 0, (prefix + suffix) / np.maximum(max_length, 1), 1.0
        )
        result += [
            hashes.fingerprints(other_start, other_length),
            prefix,
            suffix,
            similarity,
        ]
    return result


def _compute_extensions(
    texts: pa.Array, others: pa.Array, starts: pa.ListArray
) -> Columns:
    hashes = PrefixHashes(texts.to_pylist() + others.to_pylist())
    pair_counts = starts.value_lengths().fill_null(0).to_numpy()
    row_ids = np.repeat(np.arange(len(texts)), pair_counts)
    text_ids = np.stack([row_ids, row_ids + len(texts)])
    offsets = np.stack(
        [field.fill_null(-1).to_numpy() for field in starts.flatten().flatten()]
    )
    lengths = np.diff(hashes.bounds)[text_ids]
    offsets = np.where(offsets < 0, lengths, np.minimum(offsets, lengths))
    extensions = hashes.extensions(
        *(hashes.bounds[text_ids] + offsets), (lengths - offsets).min(axis=0)
    )
    return [np.split(extensions, np.cumsum(pair_counts)[:-1])]


def _fast_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Compute ``values % prime`` using floor division, which is much faster in numpy for a scalar divisor."""
    return values - values // np.uint64(prime) * np.uint64(prime)


@cache
def _build_power_table(exponent: int) -> np.ndarray:
    """Return the first 2**16 modular powers of ``base**exponent``, with one row per prime."""
    table = np.ones((len(PRIMES), 1), np.uint64)
    while table.shape[1] < 2**16:
        multipliers = [
            [pow(base, exponent * table.shape[1], prime)]
            for base, prime in zip(BASES, PRIMES)
        ]
        table = np.hstack([table, table * np.array(multipliers, np.uint64) % _MODULI])
    return table

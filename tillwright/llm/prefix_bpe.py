"""BPE token counts for every prefix of a text, computed by dynamic programming.

Every prefix of a BPE token sequence is itself the encoding of its decoded text. So of all tokens that end at a
position, exactly one can follow the last token of the preceding prefix, and the count is that prefix's count plus one
(see Berglund and van der Merwe, "Formalizing BPE tokenization", 2023).

A byte-level tokenizer pre-tokenizes text into pieces, roughly words, and merges only within them. The algorithm runs
once per distinct piece. Results are cached as *steps*: per-byte deltas of the token count, which can be negative.
"""

import json
import re
import sys
from functools import lru_cache

import ahocorasick
import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from tillwright.llm.arrays import (
    lengths_to_offsets,
    to_code_points,
    to_binary_array,
    concat_ranges,
)
from tillwright.llm.tokenizing import PieceCache

_UNSEEN, _LETTER, _DIGIT, _SIGN, _BLANK = range(5)
# Contraction suffixes that form a single piece with the preceding apostrophe.
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Bytes that a byte-level vocabulary maps to themselves. The others map to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NO_MERGE = sys.maxsize


class BpeVocabulary:
    """A BPE vocabulary. Token ids are assigned in creation order: the 256 bytes first, then one per merge."""

    def __init__(self, merges: list[tuple[str, str]]):
        """Build from merges in priority order, with each byte represented by the code point of the same value."""
        token_ids = {chr(byte): byte for byte in range(256)}
        self._halves: list[tuple[int, int] | None] = [None] * 256
        self._merged: dict[int, int] = {}
        for left, right in merges:
            # Skip unreachable merges, whose two tokens are never adjacent in an encoding.
            if (
                left in token_ids
                and right in token_ids
                and self._can_follow(token_ids[left], token_ids[right])
            ):
                token_ids[left + right] = self._merged[
                    token_ids[left] << 32 | token_ids[right]
                ] = len(self._halves)
                self._halves.append((token_ids[left], token_ids[right]))
        self._finder = ahocorasick.Automaton()
        for token, token_id in token_ids.items():
            self._finder.add_word(token, (token_id, len(token)))
        self._finder.make_automaton()

    def steps(self, pieces: list[bytes]) -> tuple[np.ndarray, list[int]]:
        """Return the concatenated per-byte token count deltas of all pieces, and the length of each piece."""
        deltas, can_follow = [], self._can_follow
        for piece in pieces:
            last_tokens, counts, position = [None], [0], 0
            for end, (token_id, length) in self._finder.iter(piece.decode("latin-1")):
                if end == position and (
                    length > end or can_follow(last_tokens[-length], token_id)
                ):
                    count = counts[-length] + 1
                    deltas.append(count - counts[-1])
                    last_tokens.append(token_id)
                    counts.append(count)
                    position += 1
        return np.array(deltas, np.int16), list(map(len, pieces))

    def _can_follow(self, left: int, right: int) -> bool:
        """Return whether encoding the concatenated text of two tokens yields the same two tokens.

        Undoes their merges in reverse order. At every stage, the pair spanning the token boundary must not have
        priority over the merge that consumed one of its two parts.
        """
        merged = self._merged
        halves = self._halves
        rank_limit = _NO_MERGE
        while merged.get(left << 32 | right, _NO_MERGE) >= rank_limit:
            if left > right and left > 255:
                rank_limit, left = left, halves[left][1]
            elif right > 255:
                # Merges of equal rank apply left to right, so the one spanning the boundary takes priority.
                rank_limit, right = right + 1, halves[right][0]
            else:
                return True
        return False


class PrefixCounter:
    """Counts as the ``tokenizers`` library would for a plain byte-level BPE file, were it given each prefix anew."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _require_plain_byte_level(config)
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_map = dict(enumerate(non_printable, 256))
        merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._cache = PieceCache(
            BpeVocabulary(
                [(a.translate(byte_map), b.translate(byte_map)) for a, b in merges]
            ).steps
        )
        self._classes = np.full(sys.maxunicode + 1, _UNSEEN, np.uint8)
        self.special_tokens = [token["content"] for token in config["added_tokens"]]

    def steps(self, texts: list[str]) -> np.ndarray:
        """Return the change in the prefix token count at each code point of the texts.

        Special tokens are treated as ordinary text here.
        """
        joined = "".join(texts)
        offsets = lengths_to_offsets([len(text) for text in texts])
        data = np.frombuffer(joined.encode(), np.uint8)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        is_piece_start, run_starts, run_ends, contraction_starts = self._split(
            joined, offsets
        )
        splits = byte_offsets[is_piece_start]
        # A whitespace run at the end of a prefix is one piece, even though the full text splits off its last character.
        run_lengths = byte_offsets[run_ends] - byte_offsets[run_starts]
        with_runs = np.append(
            data, data[concat_ranges(byte_offsets[run_starts], run_lengths)]
        )
        run_offsets = len(data) + lengths_to_offsets(run_lengths)
        deltas, _ = self._cache.numbers(
            self._cache.look_up(
                to_binary_array(with_runs, np.append(splits, run_offsets[1:]))
            )
        )
        totals = np.zeros(len(deltas) + 1, np.int32)
        np.cumsum(deltas, out=totals[1:], dtype=np.int32)
        counts = totals[byte_offsets]
        counts[contraction_starts + 2] = counts[contraction_starts] + 2
        counts[run_ends] = counts[run_starts] + np.diff(totals[run_offsets])
        return np.diff(counts)

    def _split(self, joined: str, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pre-tokenize like the byte-level regex, and record where a prefix would split differently.

        Returns a mask of piece starts; the starts and ends of whitespace runs whose last character is split off; and
        the starts of two-letter contractions, which no longer match when truncated after the first letter.
        """
        code_points = to_code_points(joined)
        classes = self._classes_of(code_points)
        is_interior = np.ones(len(code_points) + 1, bool)
        is_interior[offsets] = False
        is_piece_start = ~is_interior
        is_piece_start[1:-1] |= classes[1:] != classes[:-1]
        is_last_whitespace = (classes == _BLANK) & is_piece_start[1:] & is_interior[1:]
        run_ends = np.flatnonzero(is_last_whitespace & ~is_piece_start[:-1]) + 1
        whitespace_starts = np.flatnonzero(
            is_piece_start[:-1] & (classes == _BLANK) & ~is_last_whitespace
        )
        run_starts = whitespace_starts[np.searchsorted(whitespace_starts, run_ends) - 1]
        is_piece_start[:-1] |= is_last_whitespace
        is_piece_start[1:] &= ~(is_last_whitespace & (code_points == ord(" ")))

        apostrophes = np.flatnonzero(is_piece_start[:-1] & (code_points == ord("'")))
        contraction_starts = []
        text_ends = offsets[np.searchsorted(offsets, apostrophes, "right")]
        for start, text_end in zip(apostrophes.tolist(), text_ends.tolist()):
            if contraction := _CONTRACTION_PATTERN.match(joined, start, text_end):
                is_piece_start[start + 1], is_piece_start[contraction.end()] = (
                    False,
                    True,
                )
                if contraction.end() == start + 3:
                    contraction_starts.append(start)
        return (
            is_piece_start,
            run_starts,
            run_ends,
            np.array(contraction_starts, np.int64),
        )

    def _classes_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points, probing the pre-tokenizer for unseen ones since Python's Unicode version may differ."""
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        pre_tokenizer = ByteLevel(add_prefix_space=False)
        for code_point in np.unique(code_points[classes == _UNSEEN]).tolist():
            matches = [
                len(pre_tokenizer.pre_tokenize_str(probe + chr(code_point))) == 1
                for probe in "a1!"
            ]
            self._classes[code_point] = (
                (_LETTER, _DIGIT, _SIGN)[matches.index(True)]
                if any(matches)
                else _BLANK
            )
        return self._classes.take(code_points)


@lru_cache(maxsize=1)
def counter_for(definition: str) -> PrefixCounter:
    """Return the per-worker counter, so that its cache is reused across tasks."""
    return PrefixCounter(definition)


def _require_plain_byte_level(config: dict) -> None:
    pre_tok = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = [
        config["normalizer"],
        pre_tok.get("add_prefix_space"),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tok.get("type") != "ByteLevel"
        or not pre_tok.get("use_regex", True)
        or any(unsupported)
    ):
        raise ValueError(
            "Prefix counts need a plain byte-level BPE tokenizer without a normalizer."
        )

"""Loaders for the public tokenizers in ``TOKENIZER_DIR``, and edge-case texts for their pre-tokenization rules."""

import os
from functools import cache
from pathlib import Path

from hypothesis import strategies as st
from tokenizers import Tokenizer

_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    " ",
    " ",
    "\0",
    "'",
    "'",
    "s",
    "ll",
    "re",
    "v",
]
_FRAGMENTS += [
    "the",
    "The",
    "ing",
    "aaaa",
    "12",
    "٣",
    "½",
    ".",
    "...",
    "==",
    "é",
    "́",
    "̸",
    "ΑΣ",
    "İ",
    "日本",
    "😀",
]
_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "|>"]
EDGE_CASE_TEXTS = st.lists(
    st.sampled_from(_FRAGMENTS) | st.text(max_size=2), max_size=20
).map("".join)


@cache
def definition(name: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text()


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_str(definition(name))


def reference_token_ids(name: str, text: str) -> list[int]:
    return _tokenizer(name).encode(text, add_special_tokens=False).ids

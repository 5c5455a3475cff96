"""Byte-level BPE tokenizers for use inside tasks."""

from __future__ import annotations

import json
import os
import re

import tiktoken

# The split pattern that byte-level pre-tokenizers of the tokenizers library apply.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_tokenizer(path: str | None = None) -> tiktoken.Encoding:
    """Reads a byte-level BPE file of the tokenizers library; its ids are those of that library.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names. The
    result can be used inside tasks: Spark ships it with the function, so executors need no
    file. Ids must be in merge order, as in all vocabularies of this kind.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        spec = json.load(file)
    if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"]:
        raise ValueError("not a plain byte-level BPE tokenizer")
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    alphabet = byte_alphabet()
    ranks = {bytes(alphabet[c] for c in token): i
             for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


# Longer runs of white space than the pattern matcher can step back over.
LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def encode(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Ids of ``text``; strings of special tokens in it become those tokens."""
    ids, at = [], 0
    for blank in LONG_BLANK.finditer(text) if len(text) >= 100_000 else ():
        # The split pattern leaves the last character of white space to the word after it.
        followed = blank.end() < len(text) and not text.startswith(tuple(tokenizer.special_tokens_set), blank.end())
        end = blank.end() - followed
        ids += tokenizer.encode(text[at:blank.start()], allowed_special="all")
        ids += tokenizer._encode_single_piece(text[blank.start():end])
        at = end
    return ids + tokenizer.encode(text[at:], allowed_special="all")

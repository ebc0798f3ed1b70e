"""A fast encoder for byte-level BPE vocabularies in the JSON format of the tokenizers library.

It gives the ids that the library's ``encode(text, add_special_tokens=False)`` gives, but
merges with tiktoken, which takes about a fifth of the time.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import tiktoken

#: How byte-level BPE splits a text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


#: White space in runs so long that the pattern above, which tries every end of a run, would give up.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def byte_of_char() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 is itself, the rest follows from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes texts to token ids."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError(f"{path} is not a byte-level BPE vocabulary")
        to_byte = byte_of_char()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(to_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self.special
        }
        merged = [(m if isinstance(m, str) else " ".join(m)).replace(" ", "") for m in spec["model"]["merges"]]
        order = [spec["model"]["vocab"][m] for m in merged]
        if order != sorted(order):
            raise ValueError(f"{path}: its ids do not follow the order of its merges")
        self.bytes_of = {i: token for token, i in ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        self.lengths = np.array([len(self.bytes_of.get(i, b"")) for i in range(max(self.bytes_of) + 1)])
        name = os.path.basename(path)
        self._bpe = tiktoken.Encoding(name, pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=self.special)
        self._whole = tiktoken.Encoding(name, pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; special tokens written in it count as such."""
        done, start = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 100_000 else ():
            # A run is one pre-token, but for its last character if anything follows.
            end = run.end() - (run.end() < len(text))
            done += [self._bpe.encode_to_numpy(text[start : run.start()], allowed_special="all"), self._whole.encode_to_numpy(text[run.start() : end])]
            start = end
        rest = self._bpe.encode_to_numpy(text[start:], allowed_special="all")
        return np.concatenate([*done, rest]) if done else rest


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    return Encoder(path)

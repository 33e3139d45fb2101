"""Token ids of whole texts, and the text units that token counts remember.

The byte-level vocabulary never merges across a place where white space
follows a character that isn't white space.  Cutting texts at those places gives
units whose tokens don't depend on their surroundings.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from functools import lru_cache
from itertools import islice

import numpy as np
import tiktoken
from tokenizers import Tokenizer

SPACE = r"\t-\r \x85\xa0  -     　"  # Unicode White_Space
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
REMEMBERED = 200_000   # units kept per worker
LONG_UNIT = 200        # longer units are not kept
LONG_GAP = 50_000      # characters of white space in a row

# How the byte-level vocabularies split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Byte-level vocabularies write printable Latin-1 bytes as themselves and the others from U+0100 on.
SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in SHOWN} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(SHOWN)))}


def forget(known: dict[str, object], new: Iterable[str]) -> None:
    """Bring ``known``, to which ``new`` was just added, back to its bound.

    Long units go at once.  A full memory forgets the later half of what it
    holds: frequent units are met early, so the older half is worth keeping.
    """
    for unit in new:
        if len(unit) > LONG_UNIT:
            del known[unit]
    if len(known) > REMEMBERED:
        for unit in list(islice(reversed(known), len(known) // 2)):
            del known[unit]


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids of the byte-level vocabulary file at ``path``.

    The ids are those of the file's own library.  The ranks that a faster
    encoder needs follow from the file when its merges are in the order of their
    ids.  Special strings inside texts count as their tokens if ``special``.
    """

    def __init__(self, path: str, special: bool = True):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model = parts["model"]
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"the merges of {path} are not in the order of their ids")
        self.ranks = {bytes(map(BYTE_OF.get, token)): i for token, i in model["vocab"].items()}
        added = {t["content"]: t["id"] for t in parts["added_tokens"]} if special else {}
        self.library = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=self.ranks, special_tokens=added)
        self.path, self.special = path, special

    def encode(self, text: str) -> np.ndarray:
        if len(text) >= LONG_GAP and re.search(f"[{SPACE}]{{{LONG_GAP}}}", text):
            # White space of this length exceeds the faster encoder's stack.
            plain = Tokenizer.from_file(self.path)
            plain.encode_special_tokens = not self.special
            return np.array(plain.encode(text, add_special_tokens=False).ids, "<u4")
        return self.library.encode_to_numpy(text, allowed_special="all", disallowed_special=())


@lru_cache(maxsize=2)
def text_encoder(path: str, special: bool = True) -> TextEncoder:
    """This worker's encoder for the tokenizer file at ``path``."""
    return TextEncoder(path, special)

"""Token ids of texts, from a byte-level BPE tokenizer file."""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letters that stand for bytes in the vocabulary of byte-level BPE."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, the same as the file's own tokenizer gives.

    If the ids follow the order of the merges, as in the usual byte-level files, a faster library
    applies them. Strings of special tokens in a text count as ordinary text.
    """

    def __init__(self, file: str):
        """file: contents of a tokenizer's JSON file."""
        self.file = file
        data = json.loads(file)
        special = {t["content"] for t in data.get("added_tokens", [])}
        vocabulary = {k: v for k, v in data["model"]["vocab"].items() if k not in special}
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in data["model"].get("merges", [])]
        before = data.get("pre_tokenizer") or {}
        plain = before.get("type") == "ByteLevel" and not before.get("add_prefix_space") and not data.get("normalizer")
        if plain and [vocabulary.get(m) for m in merged] == list(range(256, 256 + len(merged))):
            letters = byte_letters()
            ranks = {bytes(letters[c] for c in k): v for k, v in vocabulary.items()}
            encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            self._encode = lambda text: encoding.encode_to_numpy(text, disallowed_special=())
        else:
            tokenizer = Tokenizer.from_str(file)
            tokenizer.encode_special_tokens = True
            self._encode = lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids)

    def __reduce__(self):
        return Encoder, (self.file,)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; null has none."""
        return self._encode(text).astype("<u4").tobytes() if text else b""

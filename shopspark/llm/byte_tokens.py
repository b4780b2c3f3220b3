"""Byte-level BPE tokens of a ``tokenizers`` file."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

#: Where such vocabularies cut a text before they merge bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str | None = None) -> bytes:
    """The file at ``path``, or ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


class ByteTokens:
    """Encodes with the ids of the given file, several times as fast as the library that wrote it.

    Ids must be numbered in the order of the merges, as such files have them.
    """

    def __init__(self, vocabulary: bytes):
        spec = json.loads(vocabulary)
        # The file shows printable bytes as their Latin-1 letters, and the others, in order, as letters from U+0100 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
        special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        ranks = {bytes(map(letters.get, token)): k for token, k in spec["model"]["vocab"].items() if token not in special}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.bytes = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, k in [*ranks.items(), *((name.encode(), k) for name, k in special.items())]:
            self.bytes[k] = token
        self.lengths = np.array([len(token) for token in self.bytes], np.int64)

    def encode(self, texts: list[str], special: bool = True) -> list[np.ndarray]:
        """Unsigned 32-bit ids of each text; without ``special``, the names of special tokens are plain text."""
        allowed = "all" if special else set()
        return [self.encoding.encode_to_numpy(text, allowed_special=allowed, disallowed_special=()) for text in texts]

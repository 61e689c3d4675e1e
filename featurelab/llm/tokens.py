"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_TEXT, END_ID = "<|endoftext|>", 50256
#: The split pattern of tiktoken fails on white space of about a million characters.
LONG_SPACE = re.compile(r"\s{100000}")


class ByteTokenizer:
    """Encodes texts with the ranks file ``byte_bpe_50k.tiktoken`` of ``folder``."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.folder = folder

    def plain(self, text: str) -> np.ndarray:
        """The ids of ``text``, strings of special tokens taken as plain text."""
        if len(text) >= 100_000 and LONG_SPACE.search(text):
            library = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
            library.encode_special_tokens = True
            return np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        return self.encoding.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit integers; null is empty."""
        pieces = [self.plain(piece).astype("<u4", copy=False).tobytes() for piece in (text or "").split(END_TEXT)]
        return np.array([END_ID], "<u4").tobytes().join(pieces)

"""Whole-text token ids from a public byte-level vocabulary."""

from __future__ import annotations

import base64
import os
from functools import cached_property

import numpy as np
import tiktoken
import tokenizers

# How the byte-level vocabulary splits text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"


class Tokenizer:
    """Encodes whole texts to packed little-endian 4-byte ids with a public rank file."""

    def __init__(self, ranks_path: str):
        self.vocabulary_path = os.path.splitext(ranks_path)[0] + ".json"
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})

    def packed_ids(self, text: str) -> bytes:
        try:
            ids = self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a very long run of white space exceeds the fast encoder's stack
            ids = np.array(self.patient.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4", copy=False).tobytes()

    @cached_property
    def patient(self) -> tokenizers.Tokenizer:
        """A slower encoder of the same vocabulary, from the file beside the ranks, for any text."""
        return tokenizers.Tokenizer.from_file(self.vocabulary_path)


def default_ranks_path() -> str:
    """The 50k byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

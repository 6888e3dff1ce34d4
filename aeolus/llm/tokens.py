"""Token ids of texts, by a byte-level BPE rank file."""

from __future__ import annotations

import base64
import functools
import os
from array import array

import tiktoken

# How byte-level BPE cuts a text before merging; no token crosses such a cut.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words that a worker remembers before it starts afresh; about 100 MB.
REMEMBERED = 500_000
END_OF_TEXT = "<|endoftext|>"  # its id is the first after the ranks


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class ByteBpe:
    """Encodes texts as little-endian unsigned 32-bit ids, one after the other.

    Strings of special tokens inside a text are ordinary text, but for ``encode_marked``.
    """

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks,
                                          special_tokens={})

    def encode(self, text: str | None) -> bytes:
        return array("I", self.encoding.encode_ordinary(text or "")).tobytes()

    def encode_marked(self, text: str | None) -> bytes:
        """As ``encode``, but every ``<|endoftext|>`` in the text is a single id."""
        mark = self.encoding.n_vocab.to_bytes(4, "little")
        return mark.join(map(self.encode, (text or "").split(END_OF_TEXT)))

    def decode(self, ids: bytes) -> str:
        return self.encoding.decode(array("I", ids).tolist())


@functools.cache
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per worker process and file."""
    return ByteBpe(path)

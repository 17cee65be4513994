"""Token ids of texts under a byte-level BPE vocabulary, fast enough for whole corpora.

Merging byte pairs is the slow part and its result depends only on the word,
so each task remembers the ids of the words it has met. A cut in front of a
single space that a letter or sign follows is always a cut of the tokenizer
too, which makes such words independent of each other.
"""

from __future__ import annotations

import base64
import os
import re
from array import array

import tiktoken

#: How the vocabulary splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Words remembered by one task.
REMEMBERED = 500_000
_SPACES_MEET = re.compile(r" \s")


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordTokenizer(dict):
    """Maps a word to the ids of a space and that word, as bytes of 16-bit numbers; encodes whole texts with it."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        if len(ranks) >= 2**16:
            raise ValueError("ids must fit into 16 bits")
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens={END_OF_TEXT: len(ranks)})

    def _plain(self, text: str) -> bytes:
        return array("H", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self._plain(" " + word)
        return found

    def ids(self, text: str) -> bytes:
        """The text's ids as 16-bit numbers in the machine's byte order."""
        if END_OF_TEXT in text:
            return array("H", self.encoding.encode(text, allowed_special="all")).tobytes()
        if _SPACES_MEET.search(text):
            return self._plain(text)
        if len(self) > REMEMBERED:
            self.clear()
        first, *words = text.split(" ")
        return self._plain(first) + b"".join(map(self.__getitem__, words))


def read_ranks(path: str) -> dict[bytes, int]:
    """A vocabulary from lines of base64 bytes and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(word): int(rank) for word, rank in map(bytes.split, lines)}

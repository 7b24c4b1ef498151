"""Token ids of texts by a byte-level BPE vocabulary, for use inside tasks."""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import tiktoken

#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: File of merge ranks, in the folder that TOKENIZER_DIR names.
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Words whose ids are remembered at most.
KNOWN_WORDS = 300_000


def read_ranks(path: str | None = None) -> bytes:
    """The content of a rank file; by default the 50k vocabulary in the folder ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


class TextEncoder:
    """Encodes texts and remembers the ids of words.

    Where a space stands alone between two words, no token reaches over it from
    the left.  Words between such spaces can therefore be encoded one by one,
    and most of them have been seen before.  Texts with other white space
    around spaces are encoded whole.  Strings of special tokens are ordinary
    text.
    """

    def __init__(self, ranks: bytes):
        by_token = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=by_token, special_tokens={})
        self.widths = np.zeros(max(by_token.values()) + 1, np.int64)
        for token, rank in by_token.items():
            self.widths[rank] = len(token)
        self.kind = np.dtype("<u2" if len(self.widths) <= 1 << 16 else "<u4")
        self.known: dict[str, bytes | None] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [text.split(" ") for text in texts]
        new: set[str] = set()
        for words in split:
            new.update(filterfalse(self.known.__contains__, words))
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {}
            new = {word for words in split for word in words}
        self._learn(list(new))
        return [self._joined(text, words) for text, words in zip(texts, split)]

    def forget(self) -> None:
        """Free the memory of remembered words; idle workers stay alive between tasks."""
        self.known = {}

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), self.kind)

    def _joined(self, text: str, words: list[str]) -> np.ndarray:
        try:
            ids = [self.known[word] for word in words]
            ids[0] = self._whole(words[0]).tobytes() if ids[0] is not None else None  # no space before the first word
            return np.frombuffer(b"".join(ids), self.kind)
        except TypeError:  # a word that can't be encoded alone
            return self._whole(text)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of `` word`` for each word; None for one that white space begins or ends."""
        plain = [word for word in words if word and word == word.strip()]
        self.known.update(dict.fromkeys(words))
        if not plain:
            return
        ids = self._whole(" " + " ".join(plain))
        sizes = np.fromiter((len(word.encode("utf-8", "replace")) + 1 for word in plain), np.int64, len(plain))
        ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(sizes)) + 1
        data, width, start = ids.tobytes(), self.kind.itemsize, 0
        for word, end in zip(plain, (ends * width).tolist()):
            self.known[word] = data[start:end]
            start = end


@lru_cache(maxsize=2)
def text_encoder(ranks: bytes) -> TextEncoder:
    """The encoder of a rank file's content; a Python worker keeps it between tasks."""
    return TextEncoder(ranks)


def pieces(n_ids: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces that a document of ``n_ids`` ids is cut into: all full but perhaps the first."""
    first = n_ids % capacity or min(n_ids, capacity)
    starts = [0, *range(first, n_ids, capacity)]
    return [(start, end - start) for start, end in zip(starts, [*starts[1:], n_ids])]

"""Token ids of whole texts under a byte-level BPE vocabulary, word by word.

Byte-level BPE cuts a text into pre-tokens and merges inside each of them only. A
space before a visible character always starts a new pre-token, so the words
between such spaces can be encoded one by one and remembered. Words whose
whole string is one token of the vocabulary are proven so once, ahead of the run
(``prove_whole_tokens``), and never reach the merging code.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Words remembered per Python worker before the memory is emptied.
REMEMBERED_WORDS = 400_000

# How the byte-level pre-tokenizer cuts a text, with possessive repeats for speed.
PRE_TOKEN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"

_SPACE_NOT_BEFORE_WORD = re.compile(r" (?:\s|$)")
_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, to be shipped to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_of_symbol() -> dict[str, int]:
    """The printable stand-in that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def _ranks(model: dict) -> dict[bytes, int]:
    """Token bytes to ids, which must follow the order of the merges."""
    vocab = model["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids do not follow its merges")
    symbols = _byte_of_symbol()
    return {bytes(symbols[c] for c in token): i for token, i in vocab.items()}


def prove_whole_tokens(content: str) -> dict[str, int]:
    """Words that, after a space, encode as exactly one token, with its id."""
    tokenizer = Tokenizer.from_str(content)
    found = {}
    for token, token_id in _ranks(json.loads(content)["model"]).items():
        if token[:1] == b" " and len(token) > 1:
            try:
                found[token.decode()[1:]] = token_id
            except UnicodeDecodeError:
                continue
    encoded = tokenizer.encode_batch([" " + w for w in found], add_special_tokens=False)
    return {w: i for (w, i), e in zip(found.items(), encoded, strict=True) if e.ids == [i]}


class TokenIds(dict):
    """Packed ids (little-endian unsigned 32-bit) of words that follow a space."""

    def __init__(self, content: str, whole: dict[str, int]) -> None:
        spec = json.loads(content)
        if spec["normalizer"] or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        self.library = Tokenizer.from_str(content)
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.merges = tiktoken.Encoding("words", pat_str=PRE_TOKEN, mergeable_ranks=_ranks(spec["model"]), special_tokens={})
        self.whole = {w: np.uint32(i).tobytes() for w, i in whole.items()}
        super().__init__(self.whole)

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._merge(" " + word)
        return ids

    def _merge(self, text: str) -> bytes:
        return np.array(self.merges.encode_ordinary(text), np.uint32).tobytes()

    def packed(self, text: str) -> bytes:
        """The ids of a whole text, exactly as the tokenizers library gives them."""
        if any(token in text for token in self.added):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self.update(self.whole)
        # Other spaces stay with the word before them.
        first, *words = _SPACE_BEFORE_WORD.split(text) if _SPACE_NOT_BEFORE_WORD.search(text) else text.split(" ")
        return self._merge(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def _coder(content: str, whole: tuple[tuple[str, int], ...]) -> TokenIds:
    return TokenIds(content, dict(whole))


def worker_coder(content: str, whole: dict[str, int]) -> TokenIds:
    """The coder of this Python worker, kept for its later tasks."""
    return _coder(content, tuple(whole.items()))

"""Tokenising whole texts quickly with a public tokenizer file.

Tokenizers cut a text into words before they look for tokens, and a corpus
repeats its words. So each task cuts texts at places where every such tokenizer
cuts as well (before white space, and between a letter and a punctuation mark),
encodes each distinct part once and looks the rest up. The ids are those of
encoding the whole text, with control strings in a text taken as plain text.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np

_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PARTS = re.compile(rf"\s*[{_LETTERS}]+(?=[\s.,;:!?]|$)|\s*\S+|\s+")
#: White space to Python but not to the tokenizers.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_SIMPLE = re.compile(r" ?[^\s0-9]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_json: str, most_words: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.most_words = most_words
        self.known: dict[str, bytes] = {}
        self.mark = self._ids("0")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _learn(self, parts: list[str]) -> None:
        """Encode parts that are not known yet. Those without digits are encoded
        in one go, with a digit between them: digits never join other signs."""
        simple = [p for p in parts if _SIMPLE.fullmatch(p)]
        for i in range(0, len(simple), 2000):
            some = simple[i : i + 2000]
            ids = np.array(self._ids("0".join(some)), "<u4")
            cuts = np.flatnonzero(ids == self.mark[0]).tolist()
            if len(cuts) == len(some) - 1:  # else left to the loop below
                begin, data = 0, ids.tobytes()
                for part, cut in zip(some, [*cuts, len(ids)], strict=True):
                    self.known[part] = data[4 * begin : 4 * cut]
                    begin = cut + 1
        for part in parts:
            if part not in self.known:
                self.known[part] = np.array(self._ids(part), "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes; null counts as empty."""
        cut = [[t] if _SEPARATORS.search(t) else _PARTS.findall(t) for t in (t or "" for t in texts)]
        missing = set().union(*cut).difference(self.known)
        if missing:
            if len(self.known) + len(missing) > self.most_words:
                self.known.clear()
                missing = set().union(*cut)
            self._learn(list(missing))
        look = self.known.__getitem__
        return [b"".join(map(look, parts)) for parts in cut]


@functools.lru_cache(maxsize=1)
def encoder(tokenizer_json: str) -> Encoder:
    """One encoder per Python worker; Spark reuses workers between tasks."""
    return Encoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer's JSON text, which goes to the executors with the task
    (a few MB at most), so that they need no copy of the file."""
    with open(path, encoding="utf-8") as f:
        return f.read()

"""Token ids of whole texts, for tokenizer files that drop white space.

Such a tokenizer encodes every word by itself, so the library is asked once per
distinct word part and the ids of a text are joined from its words.  The result
equals the library's own encoding of the whole text.
"""

from __future__ import annotations

import re
import struct

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from surveyframe.llm.workers import held

ID = np.dtype("<u4")
# Letters that no normalisation changes but lower-casing, then ASCII punctuation
# that never joins them (an apostrophe can: 's).
PLAIN_WORD = re.compile(r"([A-Za-zß-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
# Python splits words at these separators, the tokenizer does not.
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
OTHER_SEPARATORS = re.compile("[\x1c-\x1f]")
LONGEST_KEPT = 64


class WordEncoder(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers.

    It forgets all words when it holds ``capacity`` of them, which bounds its memory.
    """

    def __init__(self, path: str, capacity: int = 600_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.capacity = capacity
        self.parts: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        # The model reads the bytes of a letter as visible characters.
        seen_as = ByteLevel(add_prefix_space=False, use_regex=False)
        self.visible = str.maketrans({c: seen_as.pre_tokenize_str(c)[0][0] for c in ACCENTED})
        if self._library("Two wörds,\n") != self._part("two") + self._part("wörds") + self._part(","):
            raise ValueError(f"{path}: this tokenizer does not encode words one by one")

    def _library(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            found = self.model.tokenize(part.translate(self.visible))
            ids = struct.pack(f"<{len(found)}I", *[token.id for token in found])
            if len(self.parts) >= self.capacity:
                self.parts.clear()
            self.parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(word) > LONGEST_KEPT:
            return self._library(word)
        plain = PLAIN_WORD.fullmatch(word)
        if plain:
            ids = self._part(plain[1].lower())
            if plain[2]:
                ids += self._part(plain[2])
        else:
            ids = self._library(word)
        if len(self) >= self.capacity:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; a missing text counts as empty."""
        if not text:
            return b""
        if OTHER_SEPARATORS.search(text):
            return self._library(text)
        return b"".join(map(self.__getitem__, text.split()))


def word_encoder(path: str) -> WordEncoder:
    """One encoder per Python worker, kept between tasks."""
    return held(("words", path), lambda: WordEncoder(path))

"""Whole texts to token ids, encoding each distinct word about once per worker.

A byte-level BPE tokenizer cuts a text before every single space and around every single
line feed, and never merges across such a cut.  So the ids of a text are those of its
space-led words, one after another.  That does not hold where white space stands next to
other white space; such texts are encoded whole.

New words are encoded together, one to a line.  Those of Latin script are cut into the
tokenizer's pieces here, because its own cutting takes longer than its merges.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import regex

#: Words of one generation; a worker remembers two of them, about 60 MB.
GENERATION = 150_000
#: Texts whose new words are encoded together: few, so that they stay in the processor's cache.
TEXTS = 16
#: Marks the cuts; a text that holds it is encoded whole.
CUT = "\0"
PLAIN = re.compile(r" ?\S+")
#: Characters that every version of Unicode sorts alike into letters, digits and others.
LATIN = re.compile(r"[ -~\u00a1-\u024f]+")
#: Byte-level BPE merges within these pieces; a line feed is one of its own.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\n")
#: It writes a byte as the character of that number, or as one from 256 on if that one is not visible.
HIDDEN = [*range(33), *range(127, 161), 173]
VISIBLE = {byte: 256 + place for place, byte in enumerate(HIDDEN)}


class TokenCache:
    """Ids of words, as bytes of unsigned 32-bit integers, under one tokenizer file.

    When a generation is full the next one begins and the one before it is forgotten, but
    for the words that were met again: frequent words stay, rare ones make room.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        settings = json.loads(self.tokenizer.to_str())
        cutting = settings["pre_tokenizer"] or {}
        #: Whether words can be encoded one by one; texts of other tokenizers are encoded whole.
        self.by_word = cutting.get("type") == "ByteLevel" and cutting["use_regex"] and not cutting["add_prefix_space"] \
            and not settings["normalizer"]
        self.added = [token["content"] for token in settings["added_tokens"]]
        merge = self.tokenizer.model.tokenize

        @lru_cache(maxsize=1 << 14)
        def piece_ids(piece: str) -> bytes:
            return array("I", [token.id for token in merge(piece.encode().decode("latin-1").translate(VISIBLE))]).tobytes()

        self.piece_ids = piece_ids
        self.line_feed = self._ids("\n")
        self.words = {"\n": self.line_feed.tobytes()}
        self.earlier: dict[str, bytes] = {}

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4")

    def _learn(self, words: set[str]) -> None:
        """Take in words without white space but for a leading space."""
        new = []
        for word in words:
            if ids := self.earlier.get(word):
                self.words[word] = ids
            else:
                new.append(word)
        latin = [word for word in new if LATIN.fullmatch(word)]
        lines = "\n".join(latin)
        if latin and not any(token in lines for token in self.added):
            words, ids = iter(latin), []
            for piece in PIECES.findall(lines + "\n"):
                if piece == "\n":
                    self.words[next(words)] = b"".join(ids)
                    ids = []
                else:
                    ids.append(self.piece_ids(piece))
            new = [word for word in new if word not in self.words]
        if not new:
            return
        ids = self._ids("\n".join(new))
        data, start = ids.tobytes(), 0
        for word, end in zip(new, [*(np.flatnonzero(ids == self.line_feed[0]) * 4).tolist(), len(data)]):
            self.words[word] = data[start:end]
            start = end + 4

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; null counts as empty."""
        for some in batched(texts, TEXTS):
            cut = [text.replace("\n", "\0\n\0").replace(" ", "\0 ").split(CUT)
                   if text and self.by_word and CUT not in text else None
                   for text in some]
            if len(self.words) >= GENERATION:
                self.words, self.earlier = {"\n": self.line_feed.tobytes()}, self.words
            unknown = set().union(*filter(None, cut)).difference(self.words)
            spaced = {word for word in unknown if not PLAIN.fullmatch(word)}
            self._learn(unknown - spaced)
            for text, words in zip(some, cut):
                if not text:
                    yield np.empty(0, dtype="<u4")
                elif words is None or not spaced.isdisjoint(words):
                    yield self._ids(text)
                else:
                    yield np.frombuffer(b"".join(map(self.words.__getitem__, words)), dtype="<u4")


@lru_cache(maxsize=1)
def token_cache(path: str) -> TokenCache:
    """This worker's cache for a tokenizer file."""
    return TokenCache(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

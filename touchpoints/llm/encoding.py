"""Encoding whole texts with a `tokenizers` file, each distinct word once.

Word-level BPE files (those with a word-end suffix) never join letters across white
space, so words can be encoded alone. Natural text repeats its words: their ids
are kept and looked up, and only new words go through the tokenizer.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex

#: Words remembered at once; a full memory starts anew.
MEMORY = 1_000_000
_SPACE, _CONTROLS = regex.compile(r"\s+"), regex.compile(r"[\x1c-\x1f]")


class TextEncoder:
    """Token ids of texts as `Tokenizer.encode(text, add_special_tokens=False)` gives them."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task, one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary_size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.by_word = self._encodes_words_alone()
        self.known: dict[str, bytes] = {}
        if self.by_word:
            parts = json.loads(self.tokenizer.to_str())
            self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
            self.special = tuple(t["content"] for t in parts["added_tokens"])
            self.unchanging = Tokenizer.from_file(path)  # for words in normal form
            self.unchanging.normalizer = None
            self.last = np.zeros(self.vocabulary_size, bool)
            for token, i in self.tokenizer.get_vocab().items():
                self.last[i] = token.endswith(self.tokenizer.model.end_of_word_suffix)

    def _encodes_words_alone(self) -> bool:
        """Whether the file's steps treat each word between white space alike wherever it stands."""
        parts = json.loads(self.tokenizer.to_str())
        steps = (parts["normalizer"] or {}).get("normalizers", [])
        splits = (parts["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        return bool(
            parts["model"].get("end_of_word_suffix")
            and [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
            and splits[0].get("type") == "Split"
            and splits[0]["behavior"] == "Removed"
            and splits[0]["invert"]
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or _SPACE.search(t["content"]) for t in parts["added_tokens"])
        )

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of new words.

        Words of plain characters go to the tokenizer in lines, whose ids are told apart by
        their word-end tokens: one for each piece. It classes some other characters by rules
        of its own, so a word that has any is encoded as a text of its own.
        """
        plain = [w for w in words if ((w.isascii() or max(w) <= "\xff") if w.isalpha() else w.isascii() and w.isprintable() and not self._special(w))]
        if plain:
            lines = [" ".join(plain[i : i + 1000]).lower() for i in range(0, len(plain), 1000)]
            ids = np.concatenate([np.array(e.ids, np.uint32) for e in self.unchanging.encode_batch_fast(lines, add_special_tokens=False)])
            pieces = np.cumsum([1 if w.isalpha() else len(self.split.findall(w)) for w in plain])
            ends = (4 * np.concatenate([[0], np.flatnonzero(self.last[ids]) + 1])[pieces]).tolist()
            packed = ids.tobytes()
            self.known.update(zip(plain, (packed[a:b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))
        others = list(words.difference(plain))
        found = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((word, array("I", e.ids).tobytes()) for word, e in zip(others, found, strict=True))

    def _special(self, text: str) -> bool:
        return any(token in text for token in self.special)

    def _words(self, text: str) -> list[str]:
        """Words between white space, with A-Z in lower case as the tokenizer would have them."""
        if not self._special(text):
            text = text.lower() if text.isascii() else text.encode().lower().decode()
        # str.split() also cuts at four control characters, which the tokenizer encodes
        return _SPACE.split(text) if _CONTROLS.search(text) else text.split()

    def encode(self, texts: Iterable[str | None], together: int = 1 << 20) -> Iterator[np.ndarray]:
        """Ids of each text as unsigned 32-bit integers; null counts as empty.

        Texts are read `together` characters at a time, so that many new words
        reach the tokenizer in one call.
        """
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= together:
                yield from self._encode(waiting)
                waiting, size = [], 0
        yield from self._encode(waiting)

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        if not self.by_word:
            yield from (np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            return
        lists = [self._words(text) for text in texts]
        new = set().union(*lists) - self.known.keys()
        if len(self.known) + len(new) > MEMORY:
            self.known = {}
            new = set().union(*lists)
        if new:
            self._learn(new)
        for words in lists:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of this Python process, kept from task to task."""
    return TextEncoder(path)


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

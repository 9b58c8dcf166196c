"""Token ids of whole texts, encoding each distinct word once per worker."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

WORD_VOCABULARY = "word_bpe_49k.json"
# Words remembered by a worker (about 200 bytes each).
MAX_WORDS = 1_000_000
MAX_WORD_BYTES = 64
MAX_SIGNS = 10_000
# Signs that form tokens of their own where they follow a letter or digit at a word's end.
SIGNS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
# A sign that hardly any text holds, and that is one token of its own.
MARK = "\x01"


def vocabulary_path(name: str = WORD_VOCABULARY) -> str:
    """Path of a vocabulary file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a lower-casing vocabulary that drops white space.

    Such a vocabulary never makes a token across white space, so a text's ids
    are the ids of its words in a row. Texts that hold one of the vocabulary's
    special strings are encoded whole, as the library finds those first.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._known: dict[bytes, bytes] = {}
        self._earlier: dict[bytes, bytes] = {}
        self._signs: dict[bytes, bytes] = {}
        self._mark = self._tokenizer.encode(MARK, add_special_tokens=False).ids

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers; nothing for NULL or empty."""
        text = text or ""
        if any(s in text for s in self._special):
            return self._ids([text])[0]
        words = text.encode().lower().split()
        new = set(words).difference(self._known)
        added = set()
        if new:
            if len(self._known) > MAX_WORDS // 2:
                # The words before these are given up; those that come up again are taken over.
                self._earlier, self._known = self._known, {}
                new = set(words)
            again = new & self._earlier.keys()
            self._known.update((w, self._earlier[w]) for w in again)
            added = self._learn(new - again)
        ids = b"".join(map(self._known.__getitem__, words))
        for word in added:
            if len(word) > MAX_WORD_BYTES:
                del self._known[word]
        return ids

    def forget(self) -> None:
        """Give up all remembered words, and their memory."""
        self._known, self._earlier, self._signs = {}, {}, {}

    def counts(self, texts: list[str]) -> list[int]:
        return [len(self.encode(t)) // 4 for t in texts]

    def _learn(self, words: set[bytes]) -> set[bytes]:
        """Add the ids of words and return all words added; signs at a word's end are encoded apart from it."""
        ended, whole = [], set()
        for word in words:
            core = word.rstrip(SIGNS)
            if len(core) < len(word) and core and core[-4:].decode(errors="ignore")[-1:].isalnum():
                ended.append((word, core))
                if core not in self._known:
                    whole.add(core)
            else:
                whole.add(word)
        found = dict(zip(whole, self._word_ids(list(whole)), strict=True)) if whole else {}
        self._known.update(found)
        for word, core in ended:
            signs = word[len(core):]
            if signs not in self._signs:
                if len(self._signs) > MAX_SIGNS:
                    self._signs.clear()
                self._signs[signs] = self._ids([signs.decode()])[0]
            self._known[word] = self._known[core] + self._signs[signs]
        return words | found.keys()

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids, from one text with a mark between words: much quicker than word by word."""
        text = f" {MARK} ".join(w.decode() for w in words)
        if len(self._mark) != 1 or text.count(MARK) != len(words) - 1:
            return self._ids([w.decode() for w in words])
        ids = self._ids([text])[0]
        cuts = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == self._mark[0])).tolist()
        return [ids[a:b] for a, b in zip([0, *(c + 4 for c in cuts)], [*cuts, len(ids)], strict=True)]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The worker's encoder for a vocabulary file, kept from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)

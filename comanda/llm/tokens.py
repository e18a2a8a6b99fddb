"""Token ids of whole texts, with a cache of words."""

from __future__ import annotations

import json

import numpy as np
import regex
from tokenizers import Tokenizer

from comanda.llm.kept import keep

#: Words a worker remembers; beyond that it starts afresh.
REMEMBERED = 1_500_000
#: Latin text whose lower case and composed form do not depend on neighbouring characters.
_LATIN = regex.compile(r"[!-~¡-įı-ſ]+")


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones for themselves."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in own else next(others)) for b in range(256)]


class WordCache(dict):
    """Little-endian 32-bit ids of every piece of text between ASCII white space.

    For lower-casing vocabularies with a split pattern, where no token crosses white space: a text's ids
    are then those of its pieces in order. Latin pieces are split by the vocabulary's own pattern, so that
    equal parts share one entry; any other piece goes through the whole tokenizer."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        steps = json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.letters = _byte_letters()
        self.parts: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        spelled = part if part.isascii() else "".join([self.letters[b] for b in part.encode()])
        ids = self.parts[part] = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(spelled)])
        return ids

    def __missing__(self, key: bytes) -> bytes:
        piece = key.decode()
        if _LATIN.fullmatch(piece) and "<|" not in piece:
            ids = b"".join([self.parts.get(p) or self._part(p) for p in self.pattern.findall(piece.lower())])
        else:
            ids = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        self[key] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if len(self) + len(self.parts) > REMEMBERED:
            self.clear()
            self.parts.clear()
        if text.isascii() and "<|" not in text:  # nothing but letters changes, so more pieces are equal
            text = text.lower()
        return b"".join(map(self.__getitem__, text.encode().split()))


def cache_for(vocabulary: str) -> WordCache:
    """This worker's cache for a vocabulary, kept from task to task until another step needs the memory."""
    return keep(("words", hash(vocabulary)), lambda: WordCache(vocabulary))

"""Token ids of whole texts through a cache of encoded words.

Natural text repeats its words, and a byte-pair encoder never merges across
the start of a word.  A text is therefore cut before each space that stands
between two visible characters, every distinct piece is encoded once per
worker, and the ids are joined.  The result equals encoding the text whole.
"""

from __future__ import annotations

import os
import unicodedata
from functools import cache

import numpy as np

CACHED_WORDS = 1_500_000
_CLOSING = ",.;:!?"
_encoders: dict = {}


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file.  Strings of special tokens in
    a text are ordinary text, or with ``special_tokens`` those tokens, as the
    tokenizers library has it unless told otherwise.  At most ``CACHED_WORDS``
    pieces and those of one call are kept."""

    def __init__(self, path: str, special_tokens: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = not special_tokens
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [t.content for t in added if special_tokens]
        self._ids: dict[str, bytes | None] = {}
        self._line_end = self._direct(["\n"])[0]
        self.size = self._tokenizer.get_vocab_size()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; a null
        text has none."""
        if len(self._ids) > CACHED_WORDS:
            self._ids.clear()
        cut = [(t or "").replace(" ", "\0 ").split("\0") for t in texts]
        self._learn(set().union(*cut))
        known = self._ids.__getitem__
        out = []
        for text, pieces in zip(texts, cut):
            try:
                if text and ("\0" in text
                             or any(t in text for t in self._special)):
                    raise TypeError
                out.append(b"".join(map(known, pieces)))
            except TypeError:  # a piece that only its neighbours can settle
                out.extend(self._direct([text]))
        return out

    def _learn(self, pieces: set[str]) -> None:
        """Ids of pieces that start at a space; None where white space beside
        that space could belong to a longer token."""
        pieces = pieces.difference(self._ids)
        # Most pieces are a word of letters, with or without its space.
        plain = [p for p in pieces if p[1:].isalpha()
                 and (p[0] == " " or p[0].isalpha()) and _stays_letter(p[-1])]
        self._ids.update(zip(plain, self._encode_words(plain)))
        pieces.difference_update(plain)
        unclear = {p for p in pieces if p[-1:].isspace()
                   or p[:1] == " " and p[1:2].isspace()}
        self._ids.update(dict.fromkeys(unclear))
        pieces -= unclear
        compound = {p: own for p in pieces if len(own := _words(p)) > 1}
        simple = pieces.difference(compound).union(*compound.values())
        simple = {p for p in simple if p not in self._ids and p != "\n"}
        words = [p for p in simple if p.replace(" ", "", 1).isalpha()
                 and _stays_letter(p[-1])]
        self._ids.update(zip(words, self._encode_words(words)))
        other = list(simple.difference(words))
        self._ids.update(zip(other, self._direct(other)))
        for piece, own in compound.items():
            self._ids[piece] = b"".join([
                self._line_end if p == "\n" else self._ids[p] for p in own])

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters whose last one stays a letter: encoded as
        one list with commas between, whose id no word of letters holds, and
        cut apart at the commas."""
        comma = self._tokenizer.encode(",", add_special_tokens=False).ids
        out = []
        for i in range(0, len(words), 1000):
            some = words[i:i + 1000]
            ids = np.array(self._tokenizer.encode_batch_fast(
                [",".join(some) + ","], add_special_tokens=False)[0].ids,
                "<u4")
            ends = np.flatnonzero(ids == comma[0]).tolist()
            data = ids.tobytes()
            out += [data[4 * a + 4:4 * b] for a, b in zip([-1, *ends], ends)]
        return out

    def _direct(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False)]


@cache
def _stays_letter(character: str) -> bool:
    """Whether it is a letter that normalizing and lower-casing do not turn
    into a letter and a mark, which would join punctuation that follows."""
    return character.isalpha() and unicodedata.normalize(
        "NFC", character).lower().isalpha()


def _words(piece: str) -> list[str]:
    """Cuts where every supported tokenizer ends a word: around a lone line
    end, and between a letter and closing punctuation."""
    left, line_end, right = piece.partition("\n")
    if line_end:
        if left[-1:].strip() and right[:1].strip():
            return [*_words(left), line_end, *_words(right)]
        return [piece]
    word = piece.rstrip(_CLOSING)
    if word != piece and _stays_letter(word[-1:]):
        return [word, piece[len(word):]]
    return [piece]


def encoder(path: str, special_tokens: bool = False) -> WordEncoder:
    """The encoder of this worker process for a tokenizer file."""
    key = path, special_tokens
    if key not in _encoders:
        _encoders[key] = WordEncoder(*key)
    return _encoders[key]

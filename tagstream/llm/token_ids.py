"""Token ids of whole texts by a tokenizer file, remembering pieces already seen.

Both supported kinds of tokenizer (byte-level BPE and BPE with word ends) never
join text across a single space between two other characters. A text can thus
be cut there, and each piece needs the tokenizer only the first time a worker
meets it; so do words before a comma, a full stop or a line break. Ids equal
those of the whole text.
"""

from __future__ import annotations

import os
from functools import cached_property, lru_cache

import numpy as np
from tokenizers import Tokenizer

REMEMBERED = 600_000  # pieces a worker keeps, about 120 MB


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default that of the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> str:
    """The letter that byte-level tokenizers write for each byte: itself, or from U+0100 on if it doesn't print."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(byte if byte in plain else next(others)) for byte in range(0x100))


class _Pieces(dict):
    """Encoded ids by piece, for pieces after ``lead``; None for one that must stay joined to its neighbours."""

    def __init__(self, encoder: TextEncoder, lead: str):
        super().__init__()
        self._encoder, self._lead = encoder, lead

    def __missing__(self, piece: str) -> bytes | None:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            return None
        head, mark, rest = piece.partition("\n")
        if mark and not head[-1].isspace() and not rest[0].isspace():
            return self[head] + self._encoder.newline + self._encoder.first[rest]
        if not mark and piece[-1] in ",." and piece[-2:-1].isalpha():
            found = self[piece[:-1]] + self._encoder.marks[piece[-1]]
        else:
            found = self._encoder.encode_word(self._lead, piece)
        if len(self) < REMEMBERED:
            self[piece] = found
        return found


class TextEncoder:
    """Encodes texts to little-endian ids of ``dtype``, as the tokenizer does without adding special tokens.

    The string of a special token in a text gets that token's id. With
    ``special_as_text`` it is ordinary text, so that no text can forge such an id.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        added = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [] if special_as_text else [token.content for token in added]
        self._path = path
        self._tokenizer.encode_special_tokens = True  # texts with special tokens are not cut in pieces
        self._model = self._tokenizer.model
        self._lower = self._tokenizer.normalizer is not None and self._tokenizer.normalizer.normalize_str("A") == "a"
        self._spaced = len(self._tokenizer.encode(" ", add_special_tokens=False).ids) > 0
        self._letters = _byte_letters()
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._codes = [x.tobytes() for x in np.arange(self._tokenizer.get_vocab_size()).astype(self.dtype)]
        self.newline, self.marks = self._encode("\n"), {x: self._encode(x) for x in ",."}
        self.first, self.later = _Pieces(self, ""), _Pieces(self, " ")

    @cached_property
    def _whole(self) -> Tokenizer:
        """The tokenizer for texts that hold special tokens; most workers never meet one, so it is loaded when needed."""
        return Tokenizer.from_file(self._path)

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()

    def encode_word(self, lead: str, word: str) -> bytes:
        """Ids of a piece; one of Latin letters alone is a single word to the model, which is quicker."""
        if not word.isalpha() or not (word.isascii() or max(word) <= "\u00ff"):
            return self._encode(lead + word)
        if self._lower:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self._letters)
        if lead and self._spaced:
            word = self._letters[0x20] + word
        codes = self._codes
        return b"".join([codes[x.id] for x in self._model.tokenize(word)])

    def encode(self, text: str | None) -> bytes:
        """Ids of a text; a null text is empty."""
        if not text:
            return b""
        if any(token in text for token in self._special):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()
        first, *later = text.split(" ")
        try:
            return b"".join([self.first[first], *map(self.later.__getitem__, later)])
        except TypeError:  # white space meets a cut somewhere
            return self._encode_joined([first, *later])

    def _encode_joined(self, pieces: list[str]) -> bytes:
        """The same for texts with runs of white space, which stay in one piece with their neighbours."""
        whole = [bool(x) and not x[0].isspace() and not x[-1].isspace() for x in pieces]
        out, start = [], 0
        for k in range(1, len(pieces) + 1):
            if k == len(pieces) or (pieces[k - 1] and pieces[k] and not pieces[k - 1][-1].isspace() and not pieces[k][0].isspace()):
                if k == start + 1 and whole[start]:
                    out.append((self.later if start else self.first)[pieces[start]])
                else:
                    out.append(self._encode((" " if start else "") + " ".join(pieces[start:k])))
                start = k
        return b"".join(out)


@lru_cache(maxsize=4)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path)

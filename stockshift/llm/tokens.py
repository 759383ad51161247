"""Token ids of whole texts by a ready-made tokenizer, with a bounded word cache."""

from __future__ import annotations

import os
import re
from functools import lru_cache

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(rf"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_PLAIN = re.compile(r"( ?)([A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f]+)([,.]?)")
_CACHED_WORDS = 900_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """File ``name`` in ``folder``, which defaults to the TOKENIZER_DIR setting."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Letters(dict):
    """The form in which the tokenizer's model sees each letter."""

    def __init__(self, shown):
        self._shown = shown

    def __missing__(self, letter: int) -> str:
        self[letter] = shown = self._shown(chr(letter))
        return shown


class _Words(dict):
    """Ids of words with the white space before them, found when first asked for."""

    def __init__(self, tokenizer):
        shown = lambda text: "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text))
        self._tokenizer, self._model, self._letters = tokenizer, tokenizer.model, _Letters(shown)
        self._lead = {"": "", " ": shown(" a")[:-1]}
        self._marks = {mark: self._whole(mark) for mark in ("", ",", ".")}

    def _whole(self, piece: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in self._tokenizer.encode(piece, add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece)
        if not plain:
            coded = self._whole(piece)
        elif plain[3]:
            coded = self[piece[:-1]] + self._marks[plain[3]]
        else:
            word = self._lead[plain[1]] + plain[2].translate(self._letters)
            coded = b"".join([token.id.to_bytes(4, "little") for token in self._model.tokenize(word)])
        if len(self) < _CACHED_WORDS:
            self[piece] = coded
        return coded


class TextEncoder:
    """Encodes texts word by word, for byte-level tokenizers that never merge across white space.

    The joined ids equal those of the whole text.  Ids of a word are kept for the next
    time it occurs, up to a fixed number of words.  Plain words go straight to the
    tokenizer's model, anything else through the whole tokenizer.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._known = _Words(Tokenizer.from_file(path))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers; none for a missing text."""
        return [b"".join(map(self._known.__getitem__, _WORD.findall(text or ""))) for text in texts]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and worker process; its cache outlives a task."""
    return TextEncoder(path)

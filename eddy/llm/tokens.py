"""Whole texts to token ids, fast enough for a corpus.

A byte-pair tokenizer never merges across the start of white space, so a
text can be encoded piece by piece and the ids joined. Pieces repeat a lot;
each worker process remembers the ids of the short ones it has seen and only
sends new ones to the ``tokenizers`` library.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from functools import lru_cache
from unicodedata import is_normalized

# White space with the word after it. The control characters 1C-1F are white
# space to Python but not to the tokenizers, so they count as word characters.
_PIECES = re.compile(r"\s*(?:\S|[\x1c-\x1f])+|\s+")
# What keeps a text from being cut simply before every space and line break:
# runs of white space, which must stay whole, and any other white space.
_UNUSUAL = ["  ", " \n", "\n ", "\n\n", "\0", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
# Marks that end a word's token when they follow a letter.
_MARKS = ".,;:!?*%$#&|)\""


# Byte-level tokenizers write each byte as a character of its own: printable
# Latin-1 as it is, the others from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_MARKS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def _cut(text: str) -> list[str]:
    if any(x in text for x in _UNUSUAL):
        return _PIECES.findall(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


def _words(text: str) -> list[str]:
    """Pieces for tokenizers that ignore case and white space."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return _PIECES.findall(text)
    return (text.lower() if text.isascii() else text).split()


class TextEncoder:
    """Encodes texts with one byte-level tokenizer file; ids come as little-endian unsigned 32-bit bytes.

    Strings that spell special tokens are ordinary text, and no special
    tokens are added. ``remember`` bounds how many short pieces are kept
    before the memory starts anew; it changes speed only.
    """

    def __init__(self, tokenizer_file: str, remember: int = 1_500_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.encode_special_tokens = True
        self._remember = remember
        self._known: dict[str, bytes] = {}
        # Some tokenizers ignore case and the white space before a word.
        self._plain = len({tuple(self._tokenizer.encode(t, add_special_tokens=False).ids) for t in ("zq", "ZQ", " zq", "\nzq")}) == 1

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Ids of new pieces; a word and the marks after it are looked up apart, as they never merge."""
        known, ids, ends = self._known, {}, {}
        for p in pieces:
            word = p.rstrip(_MARKS)
            marks = p[len(word):]
            if self._plain and p.isascii():
                word = word.lstrip(" \n").lower()
            if word != p and word[-1:].isalpha():
                ends[p] = (word, marks)
        parts = []
        for p in {p for p in pieces if p not in ends}.union(*ends.values()):
            if p in known:
                continue
            if self._is_word(p):
                tokens = self._tokenizer.model.tokenize(p.encode().decode("latin-1").translate(_BYTE_MARKS))
                ids[p] = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
            else:
                parts.append(p)
        for start in range(0, len(parts), 4096):
            some = parts[start:start + 4096]
            for p, e in zip(some, self._tokenizer.encode_batch_fast(some, add_special_tokens=False)):
                ids[p] = struct.pack(f"<{len(e.ids)}I", *e.ids)
        get = lambda p: ids[p] if p in ids else known[p]
        ids.update({p: get(word) + get(marks) for p, (word, marks) in ends.items()})
        known.update((p, x) for p, x in ids.items() if len(p) <= 40)
        return ids

    def _is_word(self, piece: str) -> bool:
        """Whether the whole piece is one word to the tokenizer, so that its merges apply as they stand."""
        word = piece if self._plain else piece[piece[:1] == " ":]
        return (word.isalpha() and (word.isascii() or max(word) < "\u0530")
                and (not self._plain or word.islower() and is_normalized("NFC", word)))

    def encode(self, texts: list[str | None], end_id: int | None = None) -> list[bytes]:
        """The ids of each text (null: as empty), followed by ``end_id`` if given."""
        if len(self._known) > self._remember:
            self._known = {}
        end = b"" if end_id is None else struct.pack("<I", end_id)
        known = self._known
        cut = [(_words if self._plain else _cut)(t or "") for t in texts]
        new = self._learn({p for p in set().union(*cut) if p not in known})
        out = []
        for pieces in cut:
            try:
                ids = b"".join([known[p] for p in pieces])
            except KeyError:  # a long piece, which isn't remembered
                ids = b"".join([known[p] if p in known else new[p] for p in pieces])
            out.append(ids + end)
        return out


@lru_cache(maxsize=2)
def text_encoder(tokenizer_file: str) -> TextEncoder:
    """The worker process's encoder for a file, shared by the tasks it runs."""
    return TextEncoder(tokenizer_file)


def checksum(ids: bytes) -> int:
    """Unsigned CRC-32 of the ids' bytes."""
    return zlib.crc32(ids)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of tokenizer file ``name`` in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

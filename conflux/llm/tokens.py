"""Token ids of whole texts, with repeated words encoded once.

Byte-pair encoding never merges across the places where a tokenizer's own split pattern cuts a
text. Cutting there first and keeping each chunk's ids in a bounded per-process memory gives
exactly the ids of the whole text at a fraction of the cost, because most words repeat.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata

import regex
from tokenizers import Tokenizer

#: Chunks remembered per Python worker, and the longest chunk worth remembering (characters).
REMEMBERED = 500_000
REMEMBERED_LENGTH = 40

#: How the two kinds of vocabulary split a text into pieces (published with the vocabularies).
WORD_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
BYTE_PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}

_SPACE_LETTER = chr(_BYTE_LETTERS[0x20])

_SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
_SPACE_RUN = re.compile(r" (?:\s|$)")
_LATIN = re.compile(r"[\0-ɏ]*")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Pieces(dict):
    """Ids of the pieces within which merges happen, found on first use."""

    def __init__(self, model):
        self.model = model

    def __missing__(self, piece: str) -> bytes:
        if piece.isascii() and piece[1:].isalpha() and piece[0] == " ":
            letters = _SPACE_LETTER + piece[1:]
        elif piece.isascii() and piece.isalpha():
            letters = piece
        else:
            letters = piece.encode().decode("latin-1").translate(_BYTE_LETTERS)
        ids = [token.id for token in self.model.tokenize(letters)]
        found = struct.pack(f"<{len(ids)}I", *ids)
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = found
        return found


class _Chunks(dict):
    """Ids of chunks of text, found on first use.

    Latin text is split by the published pattern directly, which is many times faster than the
    tokenizer's own splitter; chunks in other scripts go through the tokenizer as a whole.
    """

    def __init__(self, tokenizer: Tokenizer, drops_space: bool):
        self.tokenizer = tokenizer
        self.drops_space = drops_space
        self.pieces = _Pieces(tokenizer.model)

    def __missing__(self, chunk: str) -> bytes:
        if not _LATIN.fullmatch(chunk):
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
            found = struct.pack(f"<{len(ids)}I", *ids)
        elif self.drops_space:
            lower = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).lower()
            found = b"".join([self.pieces[piece] for piece in WORD_PATTERN.findall(lower)])
        else:
            # Most chunks are a word, perhaps with a stop or comma, which needs no pattern.
            word = chunk.removeprefix(" ")
            if word.isalpha():
                found = self.pieces[chunk]
            elif word[:-1].isalpha() and word[-1] in ".,":
                found = self.pieces[chunk[:-1]] + self.pieces[chunk[-1]]
            else:
                found = b"".join([self.pieces[piece] for piece in BYTE_PATTERN.findall(chunk)])
        if len(chunk) <= REMEMBERED_LENGTH:
            self[chunk] = found
        return found


class TextEncoder:
    """Encodes texts into little-endian unsigned 32-bit token ids, as bytes.

    `drops_space` says that the tokenizer discards white space, so that words can be cut out of
    it. Otherwise a chunk keeps the space before it, which is where byte-level patterns cut.
    Where a text holds the string of a special token it gets that token's id, as the library does by
    default. A null text is empty.
    """

    def __init__(self, path: str, drops_space: bool):
        tokenizer = Tokenizer.from_file(path)
        added = {token.content: struct.pack("<I", i) for i, token in tokenizer.get_added_tokens_decoder().items()}
        self.special = added
        self.special_pattern = re.compile(f"({'|'.join(map(re.escape, sorted(added, key=len, reverse=True)))})") if added else None
        self.drops_space = drops_space
        self.known = _Chunks(tokenizer, drops_space)

    def cut(self, text: str) -> list[str]:
        if self.drops_space:
            return text.replace("\n", " ").split(" ")
        if _SPACE_RUN.search(text):
            parts = _SPACE_BEFORE_WORD.split(text)
            return [parts[0], *[" " + part for part in parts[1:]]]
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text]

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text."""
        text = text or ""
        if self.special_pattern is not None and self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            result = b"".join(self.special[part] if i % 2 else self.plain(part) for i, part in enumerate(parts))
        else:
            result = self.plain(text)
        for memory in (self.known, self.known.pieces):
            if len(memory) > REMEMBERED:
                memory.clear()
        return result

    def plain(self, text: str) -> bytes:
        """The ids of a text without special tokens."""
        return b"".join(map(self.known.__getitem__, self.cut(text))) if text else b""


_encoders: dict[tuple[str, bool], TextEncoder] = {}


def encoder(path: str, drops_space: bool) -> TextEncoder:
    """This process's encoder for a tokenizer file; it is loaded once and keeps what it learned."""
    key = (path, drops_space)
    if key not in _encoders:
        _encoders[key] = TextEncoder(path, drops_space)
    return _encoders[key]

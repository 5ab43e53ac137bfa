"""Token ids of whole texts, with the tokenizer run once per new word."""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Iterator

import numpy as np

from panelkit.llm.worker_cache import keep

#: Latin and Cyrillic letters, but for the one whose lower case ends in a mark instead of a letter.
LETTER = "A-Za-zÀ-ÖØ-öø-įı-ɏЀ-ҁҊ-ԯ"
#: A word with the white space before it; ASCII punctuation after letters starts a new chunk. Pre-tokenizers never
#: join a word to the white space after it, nor letters to such punctuation, so the ids of a text are those of its
#: chunks, one after the other.
CHUNK = re.compile(rf"[ \t\r\n]*(?:[{LETTER}]++(?![^ \t\r\n!-/:-@\[-`{{-~])|[^ \t\r\n]+)|[ \t\r\n]+")
#: Memory that an entry takes besides its letters and ids.
ENTRY_BYTES = 190
RARE_SPACE = re.compile(r"[^\S \t\r\n]")


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it prints, else the next one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in prints} | {b: chr(256 + n) for n, b in enumerate(b for b in range(256) if b not in prints)}


class TokenCache(dict):
    """Encodes texts with a tokenizer file; maps chunks to their ids, in up to about ``most_bytes`` of memory.

    Texts with white space other than blanks, tabs and line breaks are encoded
    in one piece, since tokenizers differ on what they count as white space.
    """

    def __init__(self, tokenizer_file: str, most_bytes: int = 100 << 20) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.most_bytes, self.held = most_bytes, 0
        self.letters = byte_letters()
        before = self.tokenizer.pre_tokenizer.pre_tokenize_str(" é") if self.tokenizer.pre_tokenizer else []
        #: What a blank before a word adds to it, or None if words are not written byte by byte.
        self.blank = before[0][0][:-2] if len(before) == 1 and before[0][0].endswith("Ã©") else None
        self.line_break = self.encode_whole("\n")
        self.model = self.tokenizer.model
        self.normalize = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        #: The same for ASCII letters, which most normalizers keep or lower.
        plain = {string.ascii_letters: str, string.ascii_letters.lower(): str.lower}
        self.normalize_ascii = plain.get(self.normalize(string.ascii_letters), self.normalize)

    def encode_whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; NULL counts as empty."""
        for text in texts:
            if self.held > self.most_bytes:
                self.clear()
                self.held = 0
            try:
                yield b"".join(map(self.__getitem__, CHUNK.findall(text or "")))
            except TypeError:  # a chunk with rare white space has no ids of its own
                yield self.encode_whole(text)

    def __missing__(self, chunk: str) -> bytes | None:
        """Encode a chunk not met before.

        Pre-tokenizers part letters from line breaks, and never split letters before the merges, so a word with at
        most a blank or line break before it goes straight to the merges, several times faster than a whole call.
        """
        self.held += ENTRY_BYTES + 5 * len(chunk)
        word = chunk[1:] if chunk[0] in " \n" else chunk
        if self.blank is not None and word.isalpha():
            if word.isascii():
                written = self.normalize_ascii(word)
            elif (written := self.normalize(word)).isalpha():
                written = written.encode().decode("latin-1").translate(self.letters)
            else:
                written = ""
            if written:
                tokens = self.model.tokenize(self.blank + written if chunk[0] == " " else written)
                ids = struct.pack(f"<{len(tokens)}I", *[token.id for token in tokens])
                self[chunk] = ids = self.line_break + ids if chunk[0] == "\n" else ids
                return ids
        self[chunk] = ids = None if RARE_SPACE.search(chunk) else self.encode_whole(chunk)
        return ids


def token_cache(tokenizer_file: str) -> TokenCache:
    """The cache of this worker process, kept from task to task."""
    return keep(("tokens", tokenizer_file), lambda: TokenCache(tokenizer_file))

"""Encoding texts through a cache of their space-separated chunks.

A byte-pair tokenizer never merges across a single space or line feed between two
visible characters, so a text's ids are those of its chunks joined together. Chunks repeat
far more often than they are new. Each different one is encoded once for many texts and,
while it stays in the cache, once per worker process.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa

# About 50 MB a worker process: the texts, their ids and the table that holds them.
CACHED_CHUNKS = 200_000
CACHED_LENGTH = 48
BATCH_CHARS = 1 << 20
# Texts whose words are encoded together are taken in larger portions, as words then repeat more.
WORDS_CHARS = 1 << 25

_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
# White space other than the plain space and the line feed.
_OTHER_SPACE = re.compile(r"[^\S \n]")
_ANY_SPACE = re.compile(r"\s")


class PieceCache(dict):
    """Ids of texts as little-endian unsigned 32-bit integers, by way of cached chunks.

    ``encode_one`` maps a string to such bytes. With ``keeps_space`` a chunk inside a
    text is encoded with the space before it; without it, white space only separates.
    ``encode_many`` does the same for a list of strings without white space inside; new
    chunks then cost less, as they are encoded together. ``encode_words`` gives the ids of
    those chunks that are plain words, and None for others. It should be fast, as words do not go
    through the cache then.
    """

    def __init__(
        self,
        encode_one: Callable[[str], bytes],
        keeps_space: bool,
        encode_many: Callable[[list[str]], Iterable[bytes]] | None = None,
        encode_words: Callable[[list[str]], list[bytes | None]] | None = None,
    ):
        super().__init__()
        self._encode_many, self._encode_words = encode_many, encode_words
        self._used_again: set[str] = set()
        self._encode_one, self._space = encode_one, " " if keeps_space else ""
        self._keeps_space = keeps_space
        self._marks = {mark: encode_one(mark) for mark in ".,"}
        self._ignores_case = encode_one("A") == encode_one("a")

    def _ends_in_mark(self, chunk: str) -> bool:
        """Whether the last character is encoded on its own."""
        # Tokenizers part letters from marks, but a dotted capital I ends in a combining dot once it is lower-cased.
        return chunk[-1:] in self._marks and chunk[-2:-1].lower()[-1:].isalpha()

    def __missing__(self, chunk: str) -> bytes:
        if self._ends_in_mark(chunk):
            ids = self[chunk[:-1]] + self._marks[chunk[-1]]
        else:
            ids = self._encode_one(chunk if chunk[:1] == "\n" else self._space + chunk)
        if len(chunk) <= CACHED_LENGTH:
            self[chunk] = ids
        return ids

    def _chunks(self, text: str) -> list[str]:
        """The text cut at its single spaces, and before its single line feeds, between visible characters."""
        if "  " in text or "\n " in text or " \n" in text or "\n\n" in text or text[:1] in " \n" or text[-1:] in " \n" or _OTHER_SPACE.search(text):
            return _LONE_SPACE.split(text)
        return text.replace("\n", " \n" if self._keeps_space else " ").split(" ")

    def _make_room(self) -> None:
        """Keep only chunks that came again since the last time, unless even they are too many."""
        kept = {chunk: self[chunk] for chunk in self._used_again if chunk in self}
        self.clear()
        if len(kept) <= CACHED_CHUNKS * 3 // 4:
            self.update(kept)
        self._used_again = set()

    def _learn(self, chunks: set[str]) -> None:
        """Encode the chunks that are not in the cache together."""
        self._used_again |= self.keys() & chunks
        new = {chunk[:-1] if self._ends_in_mark(chunk) else chunk for chunk in chunks if chunk not in self}
        new = [chunk for chunk in new if chunk not in self and len(chunk) <= CACHED_LENGTH and not _ANY_SPACE.search(chunk)]
        self.update(zip(new, self._encode_many([self._space + chunk for chunk in new]), strict=True))

    def _ids(self, chunks: list[str]) -> list[bytes]:
        """The ids of different chunks."""
        ids = self._encode_words(chunks) if self._encode_words else [None] * len(chunks)
        others = [at for at, own in enumerate(ids) if own is None]
        if self._encode_many:
            self._learn({chunks[at] for at in others})
        for at in others:
            ids[at] = self[chunks[at]]
        return ids

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text. The different chunks of all texts are held at once."""
        if len(self) > CACHED_CHUNKS:
            self._make_room()
        if self._ignores_case:
            texts = [text.encode("utf-8").lower().decode("utf-8") for text in texts]  # A-Z only
        first, cut = [], []
        for text in texts:
            chunks = self._chunks(text) if text else []
            first.append(self._encode_one(chunks.pop(0)) if chunks and self._keeps_space else b"")
            cut.append(pa.array(chunks, pa.large_string()))  # far smaller than a list
        if not cut:
            return []
        different = pa.concat_arrays(cut).dictionary_encode()
        ids, numbers = self._ids(different.dictionary.to_numpy(zero_copy_only=False).tolist()), different.indices.to_numpy()
        encoded, at = [], 0
        for start, chunks in zip(first, cut, strict=True):
            encoded.append(start + b"".join(map(ids.__getitem__, numbers[at : at + len(chunks)].tolist())))
            at += len(chunks)
        return encoded

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


def portions(items: Iterable[tuple], text_at: int = 1, most: int = BATCH_CHARS) -> Iterator[list[tuple]]:
    """Cut rows into lists that hold about ``most`` characters of text."""
    held, chars = [], 0
    for item in items:
        held.append(item)
        chars += len(item[text_at])
        if chars >= most:
            yield held
            held, chars = [], 0
    if held:
        yield held

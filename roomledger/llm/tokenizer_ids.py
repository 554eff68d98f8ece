"""Ids of a tokenizer file, computed inside Spark tasks."""

from __future__ import annotations

import codecs
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from roomledger.llm.piece_cache import PieceCache

# New chunks are encoded in texts of so many.
JOINED_CHUNKS = 1000

# Byte-level tokenizers write each byte as a visible character. Here the first two bytes part words instead.
_VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [byte for byte in range(256) if byte not in _VISIBLE]
BYTE_CHARACTERS = "\0\0" + "".join(chr(byte) if byte in _VISIBLE else chr(256 + _HIDDEN.index(byte)) for byte in range(2, 256))


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (by default TOKENIZER_DIR), to be sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as source:
        return source.read()


def _is_word(chunk: str) -> bool:
    """Whether a chunk holds letters only, but for a line feed before and a full stop or comma after them."""
    return chunk.isalpha() or chunk[chunk[:1] == "\n" : -1 if chunk[-1:] in (".", ",") else None].isalpha()


def word_encoder(tokenizer: Tokenizer, keeps_space: bool) -> Callable[[list[str]], list[bytes | None]]:
    """Encode plain words with the merges of a byte-level tokenizer; other chunks give None.

    Where such a tokenizer splits plain words is known, which spares its search for these places.
    """
    merges = Tokenizer(tokenizer.model)
    merges.pre_tokenizer = CharDelimiterSplit("\0")
    vocabulary, suffix = merges.get_vocab(), tokenizer.model.end_of_word_suffix or ""
    lengths = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    for token, number in vocabulary.items():
        lengths[number] = len(token.removesuffix(suffix))
    space = " " if keeps_space else ""

    def encode_part(words: list[str]) -> Iterator[bytes]:
        # Byte 0 ends a word with its mark, byte 1 parts the two, or a line feed and the word.
        text = (space + f"\0{space}".join(words) + "\0").replace(" \n", "\n\1").replace(".\0", "\1.\0").replace(",\0", "\1,\0")
        raw = text.encode("utf-8")
        ids = np.array(merges.encode_batch_fast([codecs.charmap_decode(raw, "strict", BYTE_CHARACTERS)[0]], add_special_tokens=False)[0].ids, dtype="<u4")
        data = np.frombuffer(raw, dtype=np.uint8)
        # The last token of a word is the one that reaches its last byte.
        ends = 4 * np.searchsorted(np.cumsum(lengths[ids]), np.cumsum(data > 1)[data == 0]) + 4
        joined, start = ids.tobytes(), 0
        for end in ends.tolist():
            yield joined[start:end]
            start = end

    def encode_words(chunks: list[str]) -> list[bytes | None]:
        found: list[bytes | None] = [None] * len(chunks)
        places = [at for at, chunk in enumerate(chunks) if _is_word(chunk)]
        words = [chunks[at] for at in places]
        if tokenizer.normalizer and words:
            words = tokenizer.normalizer.normalize_str(" ".join(words)).split(" ")
            still = list(map(_is_word, words))  # a letter can become two characters
            places, words = list(compress(places, still)), list(compress(words, still))
        letters = "".join(set("".join(words)) - {"\n", ".", ","})
        if len(tokenizer.pre_tokenizer.pre_tokenize_str(letters)) != 1:  # it knows some of them as marks
            return found
        for start in range(0, len(words), JOINED_CHUNKS):
            part = slice(start, start + JOINED_CHUNKS)
            for at, ids in zip(places[part], encode_part(words[part]), strict=True):
                found[at] = ids
        return found

    return encode_words


@lru_cache(maxsize=2)
def piece_cache(definition: str, keeps_space: bool) -> PieceCache:
    """The cache of this worker process for a tokenizer given by its file's content.

    ``keeps_space`` tells whether the tokenizer encodes white space or drops it.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode_one(text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    # A line feed, or else a mark between spaces, has an id of its own that no chunk without it contains.
    between, mark = ("\n", "\n") if keeps_space else (" , ", ",")
    mark_ids = np.frombuffer(encode_one(mark), dtype="<u4")

    def encode_many(chunks: list[str]) -> Iterator[bytes]:
        for at in range(0, len(chunks), JOINED_CHUNKS):
            part = chunks[at : at + JOINED_CHUNKS]
            plain = [chunk for chunk in part if mark not in chunk]
            ids = np.array(tokenizer.encode_batch_fast([between.join(plain)], add_special_tokens=False)[0].ids, dtype="<u4")
            ends = [*np.flatnonzero(ids == mark_ids[0]).tolist(), len(ids)]
            if len(mark_ids) != 1 or len(ends) != len(plain):  # this tokenizer has no such id
                yield from map(encode_one, part)
                continue
            raw, start = ids.tobytes(), 0
            own = iter(ends)
            for chunk in part:
                if mark in chunk:
                    yield encode_one(chunk)
                else:
                    end = next(own)
                    yield raw[4 * start : 4 * end]
                    start = end + 1

    return PieceCache(encode_one, keeps_space, encode_many, word_encoder(tokenizer, keeps_space))

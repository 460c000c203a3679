"""Subword ids of texts, encoding each distinct word only once per worker.

A byte-level vocabulary never joins a space with the characters before it. A
text can therefore be cut before every single space, and the ids of the parts
can be looked up and joined.
"""

from __future__ import annotations

import base64
import functools
import json
import os

import numpy as np
import tiktoken

# How byte-level vocabularies of this family cut text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
VOCABULARY = "byte_bpe_50k.json"
MOST_WORDS = 300_000


def tokenizer_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class TextEncoder:
    """Encodes whole texts; the vocabulary's added tokens, such as an end mark, keep their own ids."""

    def __init__(self, folder: str):
        with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self.bpe = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(tokenizer_file(folder)), special_tokens=added)

    def encode(self, text: str) -> np.ndarray:
        return self.bpe.encode_to_numpy(text, allowed_special="all")


@functools.cache
def text_encoder(folder: str) -> TextEncoder:
    """The worker's encoder for a tokenizer folder, kept between tasks."""
    return TextEncoder(folder)


class SubwordEncoder:
    """Encodes texts to ids, each id as a little-endian unsigned 32-bit number.

    Strings of special tokens in a text are ordinary text. At most
    ``MOST_WORDS`` words are remembered; a full memory starts anew, which
    changes the speed only.
    """

    def __init__(self, path: str):
        ranks = read_ranks(path)
        self.size = max(ranks.values()) + 1
        self.bpe = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.opens_word = np.zeros(self.size, bool)
        self.opens_word[[rank for token, rank in ranks.items() if token[:1] == b" "]] = True
        self.words: dict[str, bytes | None] = {}

    def plain(self, text: str) -> bytes:
        """Ids of a text without the memory."""
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Remember the ids of words as they follow a space.

        None stands for words with white space at an end, whose ids depend on
        their neighbours.
        """
        new = words - self.words.keys()
        if len(self.words) + len(new) > MOST_WORDS:
            self.words.clear()
            new = words
        odd = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        self.words.update(dict.fromkeys(odd))
        if not (plain := list(new - odd)):
            return
        ids = np.array(self.bpe.encode_ordinary(" " + " ".join(plain)), "<u4")
        starts = (np.flatnonzero(self.opens_word[ids]) * 4).tolist()
        data = ids.tobytes()
        self.words.update(zip(plain, (data[a:b] for a, b in zip(starts, [*starts[1:], len(data)], strict=True)), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text."""
        parts = [text.split(" ") for text in texts]
        self.learn(set().union(*[p[1:] for p in parts]))
        known = self.words
        out = []
        for text, part in zip(texts, parts, strict=True):
            try:
                out.append(self.plain(part[0]) + b"".join([known[p] for p in part[1:]]))
            except TypeError:
                out.append(self.plain(text))
        return out


@functools.cache
def encoder(path: str) -> SubwordEncoder:
    """The worker's encoder for a rank file, kept between tasks."""
    return SubwordEncoder(path)

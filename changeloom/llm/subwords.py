"""Exact and fast byte-pair encoding of many short strings at once, from tokenizer files.

Both readers turn a tokenizer's own vocabulary and merge order into ranks, so that a
whole list of words is encoded in one call.  They give the ids that the tokenizer
file's library gives for each word alone.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

# How the vocabulary files split text before merging.
BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

WORD_END = "</w>"
_OTHER = r"[^\x{21}-\x{24F}]"  # what is neither Latin nor an ASCII sign


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves, the others for the remaining bytes in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


def _vocabulary(path: str, first_merge: int) -> dict[str, int]:
    """Entries and ids of a tokenizer file whose ids follow its order of merges, as ranks must."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merges = ("".join(m) if isinstance(m, list) else m.replace(" ", "") for m in model["merges"])
    if any(model["vocab"][merged] != first_merge + k for k, merged in enumerate(merges)):
        raise ValueError(f"the ids in {path} do not follow the order of its merges")
    return model["vocab"]


def _special_tokens(path: str) -> dict[str, int]:
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


@lru_cache(maxsize=2)
def byte_level(path: str) -> tuple[tiktoken.Encoding, list[bytes]]:
    """An encoder for a byte-level vocabulary, and the bytes of each id; special tokens are ordinary text."""
    own, vocabulary = byte_alphabet(), _vocabulary(path, 256)
    special = _special_tokens(path)
    spelled = {bytes(own[c] for c in entry): k for entry, k in vocabulary.items() if entry not in special}
    return tiktoken.Encoding(path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=spelled, special_tokens={}), sorted(spelled, key=spelled.get)


class WordEncoder:
    """Encodes words by a lower-casing vocabulary that marks where words end.

    The encoder writes the mark as a space, which no word holds.  Words outside the Latin
    letters, and those with a special token's name, go to the tokenizer itself.
    """

    def __init__(self, path: str):
        own, vocabulary = byte_alphabet(), _vocabulary(path, 512)
        ranks = {}
        for entry, k in vocabulary.items():
            ended = entry != WORD_END and entry.endswith(WORD_END)
            ranks[bytes(own[c] for c in entry.removesuffix(WORD_END if ended else "")) + b" " * ended] = k
        special = _special_tokens(path)
        self.path, self.size = path, max(*vocabulary.values(), *special.values()) + 1
        self._encoding = tiktoken.Encoding(path, pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._break = ranks[b"\n "]
        self._split = regex.compile(WORD_SPLIT + r"|\n")
        self._other = "|".join([_OTHER, *map(re.escape, special)])

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return Tokenizer.from_file(self.path)

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and where each word's ids start (one more entry than words)."""
        odd = pc.match_substring_regex(words, self._other)
        joined = "\n".join([*pc.if_else(odd, pa.scalar("", words.type), words).to_pylist(), ""])
        ids = self._encoding.encode_to_numpy(" ".join([*self._split.findall(joined.lower()), ""])) if joined else np.zeros(0, np.uint32)
        breaks = np.flatnonzero(ids == self._break)
        starts = np.concatenate([[0], breaks - np.arange(len(breaks))]).astype(np.int64)
        ids = ids[ids != self._break]
        at = pc.indices_nonzero(odd).to_numpy()
        if len(at):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(words.take(pa.array(at)).to_pylist(), add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.insert(ids, np.repeat(starts[at], sizes), np.array([k for own in found for k in own], np.uint32))
            starts[1:] += np.cumsum(np.bincount(at, sizes, len(words)).astype(np.int64))
        return ids, starts


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)

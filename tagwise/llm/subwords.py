"""Subword ids of Arrow text columns, with repeated words encoded once.

A byte-level tokenizer never joins a word with the space before the next one.
Texts are therefore cut before such spaces, every distinct cut is encoded once
and remembered, and the ids of a text are put together from these.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
import tiktoken

from tagwise.llm.words import EXACT_VALUES, hash_runs

#: Bytes of text to encode at a time.
SLICE_BYTES = 1 << 22
#: How the tokenizer splits texts before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Distinct cuts that a process remembers before it starts afresh.
REMEMBERED = 1_500_000

#: Bytes that may begin a word after a space; letters whose first byte could also begin a
#: non-ASCII space are left out, which only makes some cuts longer.
_BEGINS = np.zeros(256, bool)
_BEGINS[33:] = True
_BEGINS[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def vocabulary_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Subwords:
    """Encoder for the vocabulary file at ``path``, a line of base64 bytes and id for each subword."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._tokens = ranks
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)
        self.forget()

    def spaces(self) -> tuple[np.ndarray, np.ndarray]:
        """For every id whether it is all white space, and whether it is white space and then something else."""
        blank, spaced = np.zeros(len(self.lengths), bool), np.zeros(len(self.lengths), bool)
        for token, rank in self._tokens.items():
            blank[rank] = not token.strip()
            spaced[rank] = not blank[rank] and token[:1].isspace()
        return blank, spaced

    def forget(self) -> None:
        """Free all remembered cuts.  They are kept as sorted hashes, each with the place of its ids in the pool."""
        self.hashes = np.zeros(0, np.uint64)
        self.begin, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = [np.zeros(0, np.uint32)]
        self.used = 0

    def _ids(self, text: bytes) -> np.ndarray:
        return self.encoding.encode_to_numpy(text.decode(errors="replace"), disallowed_special=())

    def first_ids(self, words: bytes, before: bytes = b"") -> np.ndarray:
        """First id of every word, each of which follows a line feed in ``words``, with ``before`` put in front of it."""
        text = words.replace(b"\n", b"\n" + before).decode(errors="replace")
        starts = np.flatnonzero(np.frombuffer(text.encode(), np.uint8) == 10) + 1
        ids = self.encoding.encode_to_numpy(text, disallowed_special=())
        return ids[np.searchsorted(np.cumsum(self.lengths[ids]), starts, "right")]

    def _learn(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, spaced: np.ndarray) -> None:
        """Encode new cuts, given in the order of the text, as one text.

        A line feed before a cut that has no space of its own keeps it apart
        from the cut before it; its id is left out.
        """
        sizes = ends - starts
        upto = np.concatenate([[0], np.cumsum(sizes)])
        joined = data[np.repeat(starts - upto[:-1], sizes) + np.arange(upto[-1])]
        joined = np.insert(joined, upto[:-1][~spaced], 10)
        ids = self._ids(joined.tobytes())
        token_ends = np.cumsum(self.lengths[ids])
        last = upto[1:] + np.cumsum(~spaced)
        end = np.searchsorted(token_ends, last) + 1
        self._store(hashes, ids, np.concatenate([[0], end[:-1]]) + ~spaced, end)

    def _store(self, hashes, ids, begin, end) -> None:
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.begin = np.insert(self.begin, at, (self.used + begin)[order])
        self.size = np.insert(self.size, at, (end - begin)[order])
        self.pool.append(ids)
        self.used += len(ids)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a slice, and where each text's ids begin and end."""
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.hashes) > REMEMBERED:
            self.forget()
        spaced = np.zeros(len(data), bool)
        spaced[:-1] = (data[:-1] == 32) & _BEGINS[data[1:]]
        spaced[offsets[1:][offsets[1:] > 0] - 1] = False  # the byte after a text's last one is another text's
        cut = spaced.copy()
        cut[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data))
        values, first, place = np.unique(hash_runs(EXACT_VALUES[data], starts, ends), return_index=True, return_inverse=True)
        near = np.minimum(np.searchsorted(self.hashes, values), max(len(self.hashes) - 1, 0))
        new = self.hashes[near] != values if len(self.hashes) else np.ones(len(values), bool)
        odd = new & ~spaced[starts[first]] & ~_BEGINS[data[starts[first]]]
        for i in np.flatnonzero(odd):  # texts that begin with white space
            ids = self._ids(data[starts[first[i]]:ends[first[i]]].tobytes())
            self._store(values[i:i + 1], ids, np.array([0]), np.array([len(ids)]))
        fresh = np.flatnonzero(new & ~odd)
        if len(fresh):
            fresh = fresh[np.argsort(first[fresh])]
            at = first[fresh]
            self._learn(values[fresh], data, starts[at], ends[at], spaced[starts[at]])
        if len(self.pool) > 1:
            self.pool = [np.concatenate(self.pool)]
        found = np.searchsorted(self.hashes, values)
        begin, size = self.begin[found][place], self.size[found][place]
        upto = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[0][np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, offsets)]


_loaded: dict[str, Subwords] = {}


def subwords(path: str) -> Subwords:
    """The encoder for a vocabulary file, loaded once per process."""
    if path not in _loaded:
        _loaded[path] = Subwords(path)
    return _loaded[path]


def unload() -> None:
    """Free the encoders and the cuts they remember, in processes that go on to other work."""
    if _loaded:
        _loaded.clear()
        pa.default_memory_pool().release_unused()

"""Token ids of whole texts, encoded word by word with remembered words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
from tokenizers import Tokenizer

from carepath.llm.words import span_hashes

#: Id that ends every document.
END_ID = b"\0\0\0\0"
#: Text handled at once; only a longer text is cut.
SLICE_BYTES = 1 << 20
#: New words that the tokenizer gets in one string, which costs less than one by one.
JOINED_WORDS = 40
#: Places for remembered pieces (a power of two), and ids remembered before all are forgotten.
PLACES = 1 << 22
REMEMBERED_IDS = 8_000_000

#: A place where any text may be cut: a space or line end after a plain character.
SAFE_CUT = re.compile(rb"(?<=[!-~])[ \n]")
_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\x0b\x0c\r")] = True
#: First bytes of characters among which Unicode has white space.
_MAYBE_SPACE = np.zeros(256, bool)
_MAYBE_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def piece_starts(codes: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each byte of a UTF-8 text.

    Byte-level tokenizers never join what stands on both sides of such a cut:
    white space begins a piece after a word, and a word after a single line end.
    Characters that may be white space beyond ASCII are not told apart, so no piece starts beside them.
    """
    space = _SPACE[codes]
    starts = np.zeros(len(codes), bool)
    if len(codes) > 1:
        starts[1:] = space[1:] & ~space[:-1]
        beyond = np.flatnonzero(starts[1:] & (codes[:-1] >= 0x80)) + 1  # where does the character before begin?
        back = np.stack([codes[np.maximum(beyond - k, 0)] for k in (2, 3)])
        starts[beyond[(back[0] == 0xC2) | (back[0] >= 0x80) & (back[0] < 0xC0) & _MAYBE_SPACE[back[1]]]] = False
        lines = np.flatnonzero(starts[:-1] & (codes[:-1] == 10)) + 1
        starts[lines[~space[lines] & ~_MAYBE_SPACE[codes[lines]]]] = True
    starts[:1] = True
    return starts


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    The result equals encoding each text in one go with a byte-level BPE
    tokenizer, whose words never reach over the cuts of :func:`piece_starts`.
    Strings of special tokens in a text are ordinary text.

    The ids of pieces are remembered by 64-bit hash and length.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # byte-level tokens have one character per byte
        self.sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(PLACES, np.uint64)
        self.spans = np.zeros((PLACES, 3), np.int32)  # bytes of the piece, its first id and number of ids
        self.ids, self.used = np.zeros(1 << 16, "<u4"), 0

    def _learn(self, words: list[bytes], others: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """First place in ``self.ids`` and number of the ids of new pieces: words after a single space, then others."""
        texts = [b"".join(words[k : k + JOINED_WORDS]).decode() for k in range(0, len(words), JOINED_WORDS)]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(texts + [x.decode() for x in others], add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.uint32)
        end = self.used + len(ids)
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(end, len(self.ids)), "<u4")])
        self.ids[self.used : end] = ids
        # No token reaches over the end of a piece, so the sizes of tokens tell where it ends.
        last = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum(np.fromiter(map(len, chain(words, others)), np.int64)))
        counts = np.diff(last, prepend=-1)
        firsts = self.used + last + 1 - counts
        self.used = end
        return firsts, counts

    def _encode_slice(self, data: bytes, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``data``, and how many come before each of the byte positions ``cuts``."""
        if self.used > REMEMBERED_IDS:
            self._forget()
        codes = np.frombuffer(data, np.uint8)
        is_start = piece_starts(codes)
        is_start[cuts[cuts < len(data)]] = True
        starts = np.flatnonzero(is_start)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = span_hashes(codes, starts, ends)
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        size, first, count = self.spans[place].T
        new = np.flatnonzero((self.hashes[place] != hashes) | (size != ends - starts))
        if len(new):
            _, one, back = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            second = codes[np.minimum(starts[one] + 1, len(codes) - 1)]
            other = (codes[starts[one]] != 32) | (ends[one] - starts[one] < 2) | _SPACE[second] | _MAYBE_SPACE[second]
            order = np.argsort(other, kind="stable")
            back = np.argsort(order)[back]
            one = one[order]
            pieces = [data[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist())]
            words = len(one) - int(other.sum())
            firsts, counts = self._learn(pieces[:words], pieces[words:])
            first, count = first.copy(), count.copy()
            first[new], count[new] = firsts[back], counts[back]
            self.hashes[place[one]] = hashes[one]
            self.spans[place[one]] = np.stack([ends[one] - starts[one], firsts, counts], axis=1)
        before = np.concatenate([[0], np.cumsum(count, dtype=np.int64)])
        ids = self.ids[np.repeat(first - before[:-1], count) + np.arange(before[-1])]
        return ids, before[np.searchsorted(starts, cuts)]

    def _encode_held(self, held: list[bytes]) -> Iterator[bytes]:
        ends = np.cumsum([0, *map(len, held)])
        ids, before = self._encode_slice(b"".join(held), ends)
        for start, end in zip(before.tolist(), before[1:].tolist()):
            yield ids[start:end].tobytes()

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text (null: empty), without an end id."""
        held, size = [], 0
        for text in texts:
            data = (text or "").encode()
            if held and size + len(data) > SLICE_BYTES:
                yield from self._encode_held(held)
                held, size = [], 0
            if len(data) <= SLICE_BYTES:
                held.append(data)
                size += len(data)
            else:
                yield b"".join(chain.from_iterable(self._encode_held([part]) for part in _parts(data)))
        if held:
            yield from self._encode_held(held)


def _parts(data: bytes) -> Iterator[bytes]:
    """A long text cut between words."""
    at = 0
    while at < len(data):
        cut = SAFE_CUT.search(data, at + SLICE_BYTES)
        end = cut.start() if cut else len(data)
        yield data[at:end]
        at = end


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> Encoder:
    """One encoder per Python worker: what it remembers serves all tasks of the worker."""
    return Encoder(path)

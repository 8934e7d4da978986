"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

In an encoding by ranked merges, each pair of neighbouring tokens is what merging that pair's bytes alone
gives, and every prefix of a text has one last token. The transducer's states are the last token and the bytes
read since. Where several tokens could come next, it emits the longest that may follow the last one, and takes it
back if no token may follow in turn. A place it has left that way is never on the way to the end, so it reads
each place once. It reads the new words of many texts side by side, a token at a time, and the last few singly.
"""

from __future__ import annotations

import base64
import codecs
import re
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property, lru_cache, partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs that are encoded separately: contractions, letters, digits, other signs, and white space.
PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: States, by the token emitted from them, and encoded words that a process keeps.
MOST_STATES = 160_000
MOST_WORDS = 120_000
#: Characters of texts whose words are encoded together, and how many runs are worth reading side by side.
BLOCK_CHARS = 2_000_000
FEWEST_RUNS = 64
#: How long a process keeps a tokenizer that it doesn't use.
IDLE_SECONDS = 5
_STOPS = (".", ",")
_NEVER = np.iinfo(np.int32).max
#: A byte that UTF-8 never uses.
_END = 0xFF
#: White space other than spaces and line feeds.
_RARE_SPACE = re.compile("[\t\x0b\x0c\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")


class Transducer:
    """Encodes byte strings by a vocabulary of ranked tokens (bytes to id, lower ids merged first)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.most_bytes = max(map(len, ranks))
        #: The two tokens whose merge gives a token; none for single bytes.
        self.halves: dict[int, tuple[int, int]] = {}
        #: Each start of a token, to the longest token that it starts with.
        self.longest: dict[bytes, int] = {b"": -1}
        for token, i in sorted(ranks.items()):  # a token comes after all that it starts with
            parts = self._merged(token)
            if parts is None:
                continue  # no merges lead to it, so it can only stand for a whole run
            if len(parts) == 2:
                self.halves[i] = parts
            for end in range(1, len(token)):
                self.longest.setdefault(token[:end], self.longest[token[: end - 1]])
            self.longest[token] = i
        #: Last token << 32 | longest token ahead, to the token emitted.
        self.emitted: dict[int, int] = {}
        self._tabulate()

    def _tabulate(self) -> None:
        """The same tokens as arrays, for many runs at once; -1 stands for no token."""
        starts = sorted(self.longest, key=lambda start: (len(start), start))
        number = {start: i for i, start in enumerate(starts)}
        #: The start before << 8 | byte, in the order of the starts they lead to; the empty start has none.
        self.steps = np.array([*(number[x[:-1]] << 8 | x[-1] for x in starts[1:]), _NEVER], np.int32)
        self.longest_at = np.array([self.longest[start] for start in starts], np.int32)
        self.unmerged = {token for token, i in self.ranks.items() if self.longest.get(token) != i}
        self.left_half, self.right_half, self.shorter, self.size = np.full((4, max(self.tokens) + 2), -1, np.int32)
        for i, (left, right) in self.halves.items():
            self.left_half[i], self.right_half[i] = left, right
        for token, i in self.ranks.items():
            self.size[i] = len(token)
            self.shorter[i] = self.longest.get(token[:-1], -1)
        merges = [
            (left << 32 | right, i)
            for token, i in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ]
        self.pairs, self.merged = np.array(sorted([*merges, (np.iinfo(np.int64).max, _NEVER)]), np.int64).T.copy()
        #: Whether any pair of a hash merges, which rules out most pairs without a search.
        self.may_merge = np.zeros(1 << 22, bool)
        self.may_merge[self._hashes(self.pairs >> 32, self.pairs & 0xFFFFFFFF)] = True

    def _merged(self, token: bytes) -> tuple[int, ...] | None:
        """The last two parts from which merges by rank make a token (one for a single byte); none if they don't make it."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, at = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                return None
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return tuple(self.ranks[p] for p in parts)

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merges leave two neighbouring tokens apart.

        Merges are undone from the last one back. At each step, the parts that then met at the border must not have
        a merge that comes before those which took them up; of two equal merges, the one further left comes first.
        """
        if left < 0:
            return True
        left_end = right_end = 1 << 62
        while True:
            across = self.ranks.get(self.tokens[left] + self.tokens[right])
            if across is not None and across < left_end and across <= right_end:
                return False
            if left in self.halves and (left > right or right not in self.halves):
                left_end, left = left, self.halves[left][1]
            elif right in self.halves:
                right_end, right = right, self.halves[right][0]
            else:
                return True

    def _hashes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) * 7919 + right) & (len(self.may_merge) - 1)

    def _may_follow_each(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """`_may_follow` for many pairs."""
        apart = np.ones(len(left), bool)
        at = np.flatnonzero(left >= 0)
        left, right = left[at], right[at]
        left_end, right_end = np.full((2, len(at)), _NEVER, np.int32)
        while len(at):
            across = np.full(len(at), _NEVER, np.int32)
            likely = np.flatnonzero(self.may_merge[self._hashes(left, right)])
            pairs = left[likely].astype(np.int64) << 32 | right[likely]
            places = np.searchsorted(self.pairs, pairs)
            across[likely] = np.where(self.pairs[places] == pairs, self.merged[places], _NEVER)
            met = (across < left_end) & (across <= right_end)
            apart[at[met]] = False
            left_part, right_part = self.right_half[left], self.left_half[right]
            undo_left = (left_part >= 0) & ((left > right) | (right_part < 0))
            undo_right = ~undo_left & (right_part >= 0)
            left_end, left = np.where(undo_left, left, left_end), np.where(undo_left, left_part, left)
            right_end, right = np.where(undo_right, right, right_end), np.where(undo_right, right_part, right)
            on = np.flatnonzero(~met & (undo_left | undo_right))
            at, left, right, left_end, right_end = at[on], left[on], right[on], left_end[on], right_end[on]
        return apart

    def _longest_ahead(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The longest tokens that start at places of a text."""
        start = np.zeros(len(at), np.int32)
        on = np.arange(len(at))
        while len(on):
            step = start[on] << 8 | text[at]
            to = np.searchsorted(self.steps, step)
            found = np.flatnonzero(self.steps[to] == step)
            on, at = on[found], at[found] + 1
            start[on] = to[found] + 1
        return self.longest_at[start]

    def encode_each(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many runs of UTF-8 text, end to end, and where those of each run end."""
        text = np.frombuffer(bytes([_END]).join([*pieces, b""]), np.uint8).astype(np.int32)
        ends = np.flatnonzero(text == _END)
        text[ends] = -1  # no token goes on there
        starts = ends - np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids, before = np.full((2, len(text)), -1, np.int32)  # at a token's first byte: the token, and where the one before starts
        left = np.zeros(len(text), bool)
        singly = [i for i, piece in enumerate(pieces) if piece in self.unmerged] if self.unmerged else []
        runs, at, last = np.arange(len(pieces)), starts, np.full(len(pieces), -1, np.int32)

        def fails(some: np.ndarray) -> np.ndarray:
            return some[left[at[some] + self.size[token[some]]] | ~self._may_follow_each(last[some], token[some])]

        while len(runs) > FEWEST_RUNS:
            token = self._longest_ahead(text, at)
            wrong = fails(np.arange(len(runs)))
            while len(wrong):
                token[wrong] = self.shorter[token[wrong]]
                none = token[wrong] < 0
                stuck, wrong = wrong[none], fails(wrong[~none])
                left[at[stuck]], ids[at[stuck]] = True, -1
                at[stuck] = before[at[stuck]]
                if len(stuck) and at[stuck].min() < 0:
                    raise ValueError("the vocabulary lacks a byte of the text")
                token[stuck] = ids[at[stuck]]
                last[stuck] = np.where(before[at[stuck]] >= 0, ids[before[at[stuck]]], -1)
                wrong = np.concatenate([stuck, wrong])
            ids[at] = token
            further = at + self.size[token]
            before[further] = at
            on = np.flatnonzero(further < ends[runs])
            runs, at, last = runs[on], further[on], token[on]
        for i in singly + runs.tolist():
            found = self.encode(pieces[i])
            ids[starts[i] : ends[i]] = -1
            ids[starts[i] : starts[i] + len(found)] = found
        kept = ids >= 0
        return ids[kept], np.cumsum(kept)[ends]

    def _next(self, last: int, ahead: int) -> int:
        """The longest token that may follow the last one, of a token ahead and those it starts with; -1 for none."""
        state = last + 1 << 32 | ahead
        found = self.emitted.get(state)
        if found is None:
            found = ahead
            while found >= 0 and not self._may_follow(last, found):
                found = self.longest[self.tokens[found][:-1]]
            if len(self.emitted) >= MOST_STATES:
                self.emitted.clear()
            self.emitted[state] = found
        return found

    def encode(self, piece: bytes) -> list[int]:
        """The ids of one run of the split pattern."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        longest, tokens = self.longest, self.tokens
        ids, last, at, left = [], -1, 0, set()
        while at < len(piece):
            ahead = longest.get(piece[at:]) if len(piece) - at <= self.most_bytes else None
            if ahead is None:
                for end in range(at + 1, len(piece)):
                    further = longest.get(piece[at:end])
                    if further is None:
                        break
                    ahead = further
            token = self._next(last, ahead)
            while token < 0 or at + len(tokens[token]) in left:
                if token < 0:
                    left.add(at)
                    token = ids.pop()
                    at -= len(tokens[token])
                    last = ids[-1] if ids else -1
                token = self._next(last, longest[tokens[token][:-1]])
            ids.append(token)
            last = token
            at += len(tokens[token])
        return ids


class _Words(dict):
    """Ids, as little-endian 32-bit integers, of words that follow a space, or start with a line feed.

    A key that starts with a space stands for the rest of it, as one run of the pattern. When MOST_WORDS have been
    added, they become the former ones; a former word that comes again is taken over, so frequent words stay known.
    """

    def __init__(self, transducer: Transducer):
        self.transducer = transducer
        self.former: dict[str, bytes] = {}

    @staticmethod
    def cut(text: str) -> list[str]:
        """The keys whose ids make up a text's."""
        if any(gap in text for gap in ("  ", "\n\n", " \n", "\n ")) or _RARE_SPACE.search(text):
            # Runs of white space belong together, so the text can't be cut at each space.
            return [" " + piece for piece in PATTERN.findall(text)]
        first, *rest = text.replace("\n", " \n").split(" ")
        return [" " + piece for piece in PATTERN.findall(first)] + rest

    @staticmethod
    def pieces(word: str) -> list[str]:
        """The runs of the pattern in the text of a key that isn't one word of letters."""
        if word[:1] == " ":
            return [word[1:]]
        if word[-1:] in _STOPS and word[:-1].isalpha():
            return [" " + word[:-1], word[-1]]
        return PATTERN.findall(word if word[:1] == "\n" else " " + word)

    def learn(self, words: set[str]) -> None:
        """Encode the words that aren't known."""
        if len(self) >= MOST_WORDS:
            self.former = dict(self)
            self.clear()
        missing = words.difference(self)
        new = missing.difference(self.former)
        self.update({word: self.former[word] for word in missing - new})
        plain, others = [word for word in new if word.isalpha()], [word for word in new if not word.isalpha()]
        cut = [self.pieces(word) for word in others]
        pieces = [" " + word for word in plain] + list(chain.from_iterable(cut))
        ids, ends = self.transducer.encode_each([piece.encode() for piece in pieces])
        ends = 4 * np.append(0, ends)[np.cumsum([0, *repeat(1, len(plain)), *map(len, cut)])]
        packed, ends = ids.astype("<i4").tobytes(), ends.tolist()
        self.update(zip(plain + others, map(packed.__getitem__, map(slice, ends, ends[1:]))))

    def ids(self, texts: list[str]) -> Iterator[bytes]:
        cut = [self.cut(text) for text in texts]
        self.learn(set().union(*cut))
        return (b"".join(map(self.__getitem__, words)) for words in cut)


class Tokenizer:
    """Texts to ids and back, by the lines of a rank file: a token in base64 and its id."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(token): int(i) for token, i in (line.split() for line in vocabulary.splitlines() if line)}
        self.tokens = {i: token for token, i in self.ranks.items()}

    @cached_property
    def words(self) -> _Words:
        return _Words(Transducer(self.ranks))

    def encode_each(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of texts as little-endian 32-bit integers."""
        block, chars = [], 0
        for text in texts:
            block.append(text)
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield from self.words.ids(block)
                block, chars = [], 0
        yield from self.words.ids(block)

    def encode(self, text: str) -> bytes:
        return next(self.encode_each([text]))

    def decode(self, ids: Iterable[int], errors: str = "strict") -> Iterator[str]:
        """Pieces of text as the ids arrive; a character split between tokens waits for its last byte."""
        state, ids = codecs.getincrementaldecoder("utf-8")(errors), iter(ids)
        while part := b"".join(map(self.tokens.__getitem__, islice(ids, 4096))):
            yield state.decode(part)
        yield state.decode(b"", final=True)


@lru_cache(1)
def _tokenizer(vocabulary: bytes) -> Tokenizer:
    return Tokenizer(vocabulary)


_release: list[threading.Timer] = []


@contextmanager
def _shared_tokenizer(vocabulary: bytes) -> Iterator[Tokenizer]:
    """One tokenizer for all tasks of a Python process.

    Spark keeps such processes for other work, so the tokenizer goes when no task has used it for IDLE_SECONDS.
    """
    while _release:
        _release.pop().cancel()
    try:
        yield _tokenizer(vocabulary)
    finally:
        _release.append(threading.Timer(IDLE_SECONDS, _tokenizer.cache_clear))
        _release[-1].daemon = True
        _release[-1].start()


def _encoded(batches, vocabulary: bytes):
    with _shared_tokenizer(vocabulary) as tokenizer:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                ids = pa.array(tokenizer.encode_each(x.as_py() or "" for x in part.column("text")), pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids], ["doc_id", "ids"])


def _decoded(batches, vocabulary: bytes):
    with _shared_tokenizer(vocabulary) as tokenizer:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                texts = pa.array(["".join(tokenizer.decode(memoryview(x.as_py() or b"").cast("I"))) for x in part.column("ids")], pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), texts], ["doc_id", "ids", "text"])


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id and ids (little-endian 32-bit integers) of every row's whole text; a null text has no ids."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(partial(_encoded, vocabulary=vocabulary), "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id, ids and the text they stand for; null ids give an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(partial(_decoded, vocabulary=vocabulary), "doc_id long, ids binary, text string")


def _checked(batches, vocabulary: bytes):
    with _shared_tokenizer(vocabulary) as tokenizer:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                encoded = []
                for doc_id, text, ids in zip(*part.select(["doc_id", "text"]), tokenizer.encode_each(x.as_py() or "" for x in part.column("text"))):
                    encoded.append(ids)
                    if "".join(tokenizer.decode(memoryview(ids).cast("I"))) != (text.as_py() or ""):
                        raise ValueError(f"the ids of document {doc_id} don't give back its text")
                counts = [len(x) // 4 for x in encoded]
                ids = pa.ListArray.from_arrays(np.cumsum([0, *counts], dtype=np.int32), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, pa.array(counts, pa.int64())], ["doc_id", "ids", "n_tokens"])


def checked(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """doc_id, ids (array) and n_tokens of every row, once its ids have been decoded to the same text."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(partial(_checked, vocabulary=vocabulary), "doc_id long, ids array<int>, n_tokens long")

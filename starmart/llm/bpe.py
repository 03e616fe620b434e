"""Byte-pair encoding and decoding of whole texts with a published vocabulary.

Merging works on all distinct words of a task at once.  An index maps each pair of
neighbouring symbols to every place where it stands.  The pair with the lowest rank is
merged at all its places, which changes the lists of the pairs around them, and so on until
no pair in the index has a rank.  A text is then its words' ids one after another.
"""

from __future__ import annotations

import functools
import heapq
import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text_hashing import chunks, text_buffer, words

_MOST_PIECES = 300_000  # remembered per worker; beyond this the memory starts afresh


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(other)) for b in range(256)]


@dataclass
class Vocabulary:
    """A byte-level BPE vocabulary whose words carry an end mark and whose white space is dropped."""

    tokens: list[str]
    ids: dict[str, int]
    merges: dict[tuple[int, int], tuple[int, int]]  # pair of ids: (rank, merged id)
    special: dict[str, int]
    end: str

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a tokenizer file (JSON) from a local path on the driver."""
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        ids, end = stored["model"]["vocab"], stored["model"]["end_of_word_suffix"] or ""
        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        merges = {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(pairs)}
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        names = {**{i: t for t, i in ids.items()}, **{i: t for t, i in special.items()}}
        return cls([names.get(i, "") for i in range(max(names) + 1)], ids, merges, special, end)

    @functools.cached_property
    def encoder(self) -> Encoder:
        """An encoder that tasks of one worker process share, so words met by one task are known to the next."""
        return Encoder(self)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "encoder"}


@dataclass
class Rows:
    """Lists of numbers, stored one after another."""

    values: np.ndarray
    sizes: np.ndarray

    @functools.cached_property
    def begins(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def __add__(self, other: Rows) -> Rows:
        return Rows(np.concatenate([self.values, other.values]), np.concatenate([self.sizes, other.sizes]))

    def replaced(self, by: Rows) -> Rows:
        """The lists with each number replaced by the list of that number in ``by``."""
        begin, size = by.begins[self.values], by.sizes[self.values]
        total = np.concatenate([[0], np.cumsum(size)])
        values = by.values[np.repeat(begin - total[:-1], size) + np.arange(total[-1])]
        ends = np.concatenate([[0], np.cumsum(self.sizes)])
        return Rows(values, np.diff(total[ends]))


class Encoder:
    """Encodes texts, remembering the pieces between white space that it has met.

    Texts are looked up piece by piece in bulk, by hash; only pieces that are new to the task
    become Python strings.
    """

    # Pieces hold no white space, so a line feed can end a piece and a tab can mark a special token.
    _word = regex.compile(r"\n|\t.|'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\t-\r\x85\p{Z}\p{L}\p{N}]+")

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.special = {token: f"\t{chr(33 + i)}" for i, token in enumerate(vocabulary.special)}
        spelled = byte_characters()
        self.inner = np.array([vocabulary.ids[c] for c in spelled])
        self.last = np.array([vocabulary.ids[c + vocabulary.end] for c in spelled])
        pairs = np.array([(a, b, m) for (a, b), (_, m) in vocabulary.merges.items()], np.int64).reshape(-1, 3)
        codes = pairs[:, 0] << 32 | pairs[:, 1]
        self.by_code = np.argsort(codes)
        self.codes, self.pairs = codes[self.by_code], pairs.tolist()
        self._forget()

    def _forget(self) -> None:
        """Start with the special tokens as the only known words."""
        self.words = {"\n": -1} | {mark: i for i, mark in enumerate(self.special.values())}
        self.word_ids = Rows(np.array(list(self.vocabulary.special.values()), np.int64), np.ones(len(self.special), np.int64))
        self.hashes, self.numbers = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.piece_words = Rows(np.zeros(0, np.int64), np.zeros(0, np.int64))
        self.unread: list[bytes] = []

    def _look_up(self, texts: pa.Array) -> Rows:
        """The numbers of each text's pieces."""
        found = words(texts)
        data, offsets = text_buffer(texts)
        hashes, first, number = np.unique(found.hashes, return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        fresh = first[new]
        begin, size = offsets[found.text[fresh]] + found.starts[fresh], found.ends[fresh] - found.starts[fresh] + 1
        stop = np.cumsum(size) - 1
        spelled = np.append(data, np.uint8(10))[np.minimum(np.repeat(begin - stop + size - 1, size) + np.arange(size.sum()), len(data))]
        spelled[stop] = 10
        self.unread.append(spelled.tobytes())
        known = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(known, kind="stable")
        self.numbers = np.concatenate([self.numbers, len(self.numbers) + np.arange(len(fresh))])[order]
        self.hashes = known[order]
        return Rows(self.numbers[np.searchsorted(self.hashes, hashes)][number].astype(np.int32), np.diff(found.bounds))

    def _read(self) -> None:
        """Split the pieces met since the last call into words, and encode those that are new."""
        split = self._split(b"".join(self.unread).decode())
        self.unread = []
        new = list(set(split).difference(self.words))
        first = len(self.word_ids.sizes)
        self.words.update(zip(new, range(first, first + len(new)), strict=True))
        number = np.fromiter(map(self.words.__getitem__, split), np.int64, len(split))
        stop = np.flatnonzero(number < 0)
        self.piece_words = self.piece_words + Rows(number[number >= 0], np.diff(stop, prepend=-1) - 1)
        self.word_ids = self.word_ids + self._merge(new)

    def encode(self, texts: pa.Array) -> Iterator[Rows]:
        """The ids of each text, in parts of about a megabyte of text."""
        for lo, hi in chunks(texts, 8 << 20):
            if len(self.numbers) > _MOST_PIECES:
                self._forget()
            some = texts[lo:hi]
            pieces = [self._look_up(some[i:j]) for i, j in chunks(some, 1 << 20)]
            self._read()
            for part in pieces:
                yield part.replaced(self.piece_words).replaced(self.word_ids)

    def _split(self, text: str) -> list[str]:
        """Words in lower case, marks of special tokens and ends of pieces."""
        for token, mark in self.special.items():
            text = text.replace(token, mark)
        if not text.isascii():
            # Each character is lowered by itself: a capital sigma never becomes a final one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self._word.findall(text.lower())

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, -1 for pairs that don't merge."""
        code = np.where((left < 0) | (right < 0), -1, left << 32 | right)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.by_code[at], -1)

    def _merge(self, new: list[str]) -> Rows:
        """Merge the symbols of all ``new`` words together, by way of the index of pairs."""
        if not new:
            return Rows(np.zeros(0, np.int64), np.zeros(0, np.int64))
        data = np.frombuffer(("\n".join(new) + "\n").encode(), np.uint8)
        stop = data == 10
        symbol = np.where(stop, -1, np.where(np.roll(stop, -1), self.last[data], self.inner[data]))
        after, before = np.arange(1, len(symbol) + 1), np.arange(-1, len(symbol) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(at: np.ndarray, ranks: np.ndarray) -> None:
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            if not len(at):
                return
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            first = np.flatnonzero(np.diff(ranks, prepend=-1))
            for rank, lo, hi in zip(ranks[first].tolist(), first.tolist(), [*first[1:].tolist(), len(at)], strict=True):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at[lo:hi])

        add(np.arange(len(symbol) - 1), self._ranks(symbol[:-1], symbol[1:]))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.pairs[rank]
            at = np.sort(np.concatenate(places.pop(rank)))
            at = at[np.diff(at, prepend=-1) > 0]
            # An earlier merge may have taken one of the two.
            at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
            if left == right:
                at = _apart(at, after)
            gone = after[at]
            symbol[at], symbol[gone] = merged, -2
            after[at] = after[gone]
            before[after[at]] = at
            add(np.concatenate([before[at], at]), self._ranks(np.concatenate([symbol[before[at]], symbol[at]]), np.concatenate([symbol[at], symbol[after[at]]])))
        kept = np.concatenate([[0], np.cumsum(symbol >= 0)])[1:][stop]
        return Rows(symbol[symbol >= 0], np.diff(kept, prepend=0))


def _apart(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of places whose pairs overlap, as in a run of one symbol, every second from the left."""
    kept, taken = [], -1
    for i in at.tolist():
        if i != taken:
            kept.append(i)
            taken = int(after[i])
    return np.array(kept, np.int64)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``ids``, the token ids of the whole ``text``; null and empty texts have none."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    columns = [c for c in docs.columns if c != "ids"]

    def run(batches):
        encoder = shared.value.encoder
        for batch in batches:
            done = 0
            for found in encoder.encode(batch["text"]):
                part = batch.slice(done, len(found.sizes))
                done += len(found.sizes)
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(found.sizes)).astype(np.int32)), pa.array(found.values.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*(part[c] for c in columns), ids], names=[*columns, "ids"])

    schema = docs.select(columns).withColumn("ids", F.array(F.lit(0))).schema
    return docs.select(columns).mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of ``ids``, special ones too, joined by a space."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    columns = [c for c in encoded.columns if c != "decoded"]

    def run(batches):
        name = shared.value.tokens.__getitem__
        for whole in batches:
            for lo in range(0, whole.num_rows, 1000):
                batch = whole.slice(lo, 1000)
                texts = [" ".join(map(name, ids.values.to_numpy())) if ids.is_valid and len(ids) else "" for ids in batch["ids"]]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(texts, pa.string())], names=[*columns, "decoded"])

    schema = encoded.select(columns).withColumn("decoded", F.lit("")).schema
    return encoded.select(columns).mapInArrow(run, schema)

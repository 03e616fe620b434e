"""Tokens of two tokenizers side by side: which of them cover the same bytes of a text.

One tokenizer is a byte-level BPE (a JSON file), the other a piece model with byte fallback.  The character
offsets that the libraries report are coarse cuts: they settle most tokens, but tokens that hold
only some bytes of a character share that character's offsets.  Those are told apart by their decoded bytes.

Texts are split before each space that follows a word, where both tokenizers always end a token.  Such
a unit is aligned once per worker and looked up from then on.  How often two tokens are linked in all
texts is counted from each document's distinct pairs, which meet the counts in blocks of documents.
"""

from __future__ import annotations

import functools
import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.bpe import Rows, byte_characters
from starmart.llm.tables import stored
from starmart.llm.text_hashing import chunks

BLOCK_BYTES = 4 << 20
_MOST_UNITS = 400_000  # remembered per worker; beyond this the memory starts afresh
_UNIT = re.compile(r" [^ ]*(?:(?<!\S) [^ ]*)*")
_WHOLE = re.compile(r"(?s).+")
_FALLBACK = re.compile(r"<0x([0-9A-F]{2})>")

ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs array<long>, times array<int>, block long")


def _numbers(values: list[int]) -> np.ndarray:
    return np.array(values, np.int64)


@dataclass
class Tokenizers:
    """The files of both tokenizers, read on Spark's driver and opened once in each worker."""

    byte_level: str
    pieces: bytes

    @classmethod
    def load(cls, byte_level_path: str, piece_model_path: str) -> Tokenizers:
        with open(byte_level_path, encoding="utf-8") as a, open(piece_model_path, "rb") as b:
            return cls(a.read(), b.read())

    @functools.cached_property
    def aligner(self) -> Aligner:
        return Aligner(self)

    def __getstate__(self):
        return {"byte_level": self.byte_level, "pieces": self.pieces}


@dataclass
class Tokens:
    """Tokens of a text."""

    ids: np.ndarray
    coarse: np.ndarray  # where each token ends, by the library's account
    decoded: list[bytes]  # bytes of each id

    def spell(self, text: str) -> bool:
        return b"".join(map(self.decoded.__getitem__, self.ids.tolist())) == text.encode()

    def ends(self, exact: bool) -> np.ndarray:
        """Byte after each token.  Where characters have several bytes, decoded tokens tell how many each token holds."""
        return self.coarse if exact else np.cumsum([len(self.decoded[i]) for i in self.ids.tolist()])


class Aligner:
    """Aligns texts unit by unit, remembering the units that it has met."""

    def __init__(self, files: Tokenizers):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        self.a, self.b = Tokenizer.from_str(files.byte_level), SentencePieceProcessor(model_proto=files.pieces)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        spelled = {c: i for i, c in enumerate(byte_characters())}
        vocabulary = json.loads(files.byte_level)["model"]["vocab"]
        self.a_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(spelled.get(c, 0) for c in token)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(_FALLBACK.fullmatch(p)[1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        # Ids as they stand in groups, with what follows them: one of the first tokenizer has two ends, of the second three.
        self.spelled = pa.array([f"{i}{end}" for i in range(len(self.a_bytes)) for end in ",|"] + [f"{i}{end}" for i in range(len(names)) for end in (",", ";", "")])
        # A piece that goes on after a space could join two units: then texts are taken whole.
        self.unit = _WHOLE if any(re.search("[^▁]▁", p) for p in names) else _UNIT
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of both, groups and links; -1 where bytes differ
        self.pair_numbers: dict[int, int] = {}
        self.pair_codes = _numbers([])
        self.links = Rows(_numbers([]), _numbers([]))

    def _tokens(self, text: str) -> tuple[Tokens, Tokens]:
        """Tokens of both tokenizers for a text that starts with a space, with the ends that the libraries report."""
        a = self.a.encode(text, add_special_tokens=False)
        first = Tokens(_numbers(a.ids), _numbers([end for _, end in a.offsets]), self.a_bytes)
        if len(text) == 1:  # the model puts a space before any text but an empty one
            return first, Tokens(_numbers([self.b.piece_to_id("▁")]), _numbers([1]), self.b_bytes)
        b = self.b.encode(text[1:], return_type="proto").pieces
        return first, Tokens(_numbers([p.id for p in b]), _numbers([p.end for p in b]) + 1, self.b_bytes)

    def _learn(self, new: list[str]) -> None:
        """Align units that weren't met before; those that end in a word are encoded as one text."""
        words = [u for u in new if not u[-1].isspace()]
        parts = [words[lo:lo + 10_000] for lo in range(0, len(words), 10_000)] + [[u] for u in new if u[-1].isspace()]
        for units in parts:
            text = "".join(units)
            a, b = self._tokens(text)
            if a.spell(text) and b.spell(text):
                self._remember(units, a, b)
            else:  # rare: set aside the units that one of the two doesn't give back
                for unit in units:
                    a, b = self._tokens(unit)
                    self._remember([unit], *((a, b) if a.spell(unit) and b.spell(unit) else (None, None)))
        self.pair_codes = np.fromiter(self.pair_numbers, np.int64, len(self.pair_numbers))

    def _remember(self, units: list[str], a: Tokens | None, b: Tokens | None) -> None:
        """Group and link the tokens of units, all at once; without tokens, the units can't be aligned."""
        self.known.update(zip(units, range(len(self.groups), len(self.groups) + len(units)), strict=True))
        if a is None:
            self.groups += [""] * len(units)
            self.sizes = np.concatenate([self.sizes, np.full((len(units), 4), -1)])
            self.links = self.links + Rows(_numbers([]), np.zeros(len(units), np.int64))
            return
        bounds = np.cumsum([0, *(len(u.encode()) for u in units)])
        # Characters are bytes in a text without others; else the second's ends are bytes, the first's are characters.
        exact = len("".join(units)) == bounds[-1]
        a_ends, b_ends = a.ends(exact), b.ends(exact)
        ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
        both = np.append(ends[1:] == ends[:-1], False)
        cuts, ends = ends[both], ends[~both]

        def in_units(places: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(places, bounds, "right"))

        a_counts, b_counts = in_units(a_ends), in_units(b_ends)

        # Between two ends, one token of each covers the bytes.
        codes, number = np.unique(a.ids[np.searchsorted(a_ends, ends)] << 32 | b.ids[np.searchsorted(b_ends, ends)], return_inverse=True)
        numbers = _numbers([self.pair_numbers.setdefault(c, len(self.pair_numbers)) for c in codes.tolist()])[number]
        self.links = self.links + Rows(numbers, in_units(ends))
        self.sizes = np.concatenate([self.sizes, np.stack([a_counts, b_counts, in_units(cuts), in_units(ends)], axis=1)])

        a_word = 2 * a.ids + _among(a_ends, cuts)
        b_word = 2 * len(self.a_bytes) + 3 * b.ids + _among(b_ends, cuts) + _among(b_ends, bounds)
        order = np.argsort(np.concatenate([2 * np.searchsorted(cuts, a_ends), 2 * np.searchsorted(cuts, b_ends) + 1]), kind="stable")
        words = self.spelled.take(pa.array(np.concatenate([a_word, b_word])[order]))
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(np.append(0, a_counts + b_counts)).astype(np.int32)), words)
        self.groups += pc.binary_join(lists, "").to_pylist()

    def align(self, texts: list[str | None]) -> pa.Table:
        """Counts, groups and distinct links of each text."""
        if len(self.known) > _MOST_UNITS:
            self._forget()
        units = [self.unit.findall(f" {t}") if t else [] for t in texts]
        new = {u for own in units for u in own}.difference(self.known)
        if new:
            self._learn(list(new))
        numbers = [[self.known[u] for u in own] for own in units]
        counts, groups = np.zeros((len(texts), 4), np.int64), []
        for row, own in enumerate(numbers):
            sizes = self.sizes[own]
            if len(own) and sizes.min() < 0:
                own.clear()  # a text that one of the two can't spell has no tokens
            elif len(own):
                counts[row] = sizes.sum(axis=0)
            groups.append(";".join([self.groups[n] for n in own]))
        sizes = _numbers([len(own) for own in numbers])
        links = Rows(_numbers([n for own in numbers for n in own]), sizes).replaced(self.links)
        pair, times = np.unique(np.repeat(np.arange(len(texts)), links.sizes) << 32 | links.values, return_counts=True)
        ends = np.searchsorted(pair >> 32, np.arange(len(texts) + 1)).astype(np.int32)
        codes = self.pair_codes[pair & 0xFFFFFFFF]
        return pa.table([
            *map(pa.array, counts.T), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(ends), pa.array(codes)),
            pa.ListArray.from_arrays(pa.array(ends), pa.array(times.astype(np.int32)))], names=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def _among(values: np.ndarray, sorted_: np.ndarray) -> np.ndarray:
    """Which ``values`` are in a sorted array that reaches as far as they do."""
    return sorted_[np.searchsorted(sorted_, values)] == values


def align_tokens(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Align the tokens of both tokenizers over the whole ``text`` of each row of ``docs`` (doc_id, text).

    Returns a row for each row: doc_id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` and ``groups``, a text like
    ``1,2|3;4|5,6``: ids of both where tokens of both end at the same byte.  A link is a pair of tokens that share a byte;
    ``pairs`` (first id << 32 | second id) and ``times`` hold them for :func:`count_links`, with the ``block`` of rows that
    were read together.  A space is put before each text, as the piece model does.  Texts that are null, empty
    or that one of the two can't give back exactly have no tokens.  Repeated rows stay; other columns are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizers)

    def run(batches):
        block = TaskContext.get().partitionId() << 33
        for batch in batches:
            for lo, hi in chunks(batch["text"], BLOCK_BYTES):
                part = batch.slice(lo, hi - lo)
                found = shared.value.aligner.align(part["text"].to_pylist())
                found = found.add_column(0, "doc_id", part["doc_id"]).append_column("block", pa.array(np.full(len(found), block)))
                yield from found.combine_chunks().to_batches()
                block += 1

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, ALIGNED)


def count_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``pairs``, ``times`` and ``block``.

    A pair's count is how many links of all rows hold it.  ``count_sum`` adds up the counts of a row's links;
    ``n_best`` counts its links whose pair is the most frequent of its second id, ties included.  ``aligned`` must be a
    stored table, as a block's number is only fixed once written.  Each block meets its own pairs' counts, one row a pair,
    so a pair that all documents have costs one row a block.
    """
    pair = F.explode(F.arrays_zip("pairs", "times")).alias("link")
    seen = stored(aligned.select("block", pair).groupBy("block", F.col("link.pairs").alias("pair")).agg(F.sum("link.times").alias("times")), "pairs")
    counts = seen.groupBy("pair").agg(F.sum("times").alias("count"))
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))  # at most one row for each first id
    counts = counts.withColumn("best", F.col("count") == most)
    held = seen.select("block", "pair").join(counts, "pair").select(F.col("block").alias("in_block"), "pair", "count", "best")
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "block", "n_best", "count_sum")]

    def total(docs: pa.Table, pairs: pa.Table) -> pa.Table:
        order = np.argsort(pairs["pair"].to_numpy())
        known, count, best = (pairs[c].to_numpy()[order] for c in ("pair", "count", "best"))
        column = docs["pairs"].combine_chunks()
        at = np.searchsorted(known, column.flatten().to_numpy())
        times = docs["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        ends = np.cumsum(np.append(0, column.value_lengths().to_numpy()))
        sums = [np.append(0, np.cumsum(times * worth[at]))[ends] if len(at) else np.zeros(len(ends), np.int64) for worth in (best.astype(np.int64), count)]
        return pa.table([*(docs[c] for c in kept), *(pa.array(np.diff(s)) for s in sums)], names=[*kept, "n_best", "count_sum"])

    schema = aligned.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema
    return aligned.groupBy("block").cogroup(held.groupBy("in_block")).applyInArrow(total, schema)

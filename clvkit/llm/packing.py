"""Packing of tokenised documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces are placed longest first, each into the open
sequence that has room in every dimension and is left with the smallest
weighted residual.  Blocks of pieces are packed side by side; a block leaves at
most a few sequences part-filled, whatever the size of the corpus.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clvkit.llm.hashing import byte_codes, hash_words
from clvkit.llm.storage import settled

#: Pieces packed together in one task.
BLOCK_PIECES = 16_384
#: Texts tokenised together, and distinct letter and symbol runs remembered between groups.
_GROUP_TEXTS = 1024
_REMEMBERED = 300_000
_CODES = byte_codes()
#: A word whose ids are those of its lower-case letters, then those of its symbols.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;=?@\[-^`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Capacity(NamedTuple):
    """Limits of one sequence and the weight of each dimension in the residual."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    The vocabulary never joins words across white space, nor letters with
    symbols, so a text's ids are those of these parts in a row.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_file(path)
        self._parts = Tokenizer(self._whole.model)  # skips normalising what is lower case already
        self._parts.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = self._whole.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._letters = _byte_letters()
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._ids, self._sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row, and how many each has."""
        shown = [p if p.isascii() else p.encode().decode("latin-1").translate(self._letters) for p in parts]
        lines = [" ".join(shown[i : i + 500]) for i in range(0, len(shown), 500)]
        found = self._parts.encode_batch_fast(lines, add_special_tokens=False)
        ids = np.concatenate([np.empty(0, np.uint32), *(np.array(e.ids, np.uint32) for e in found)])
        return ids, np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._index) > _REMEMBERED:
            self._forget()
        index, known = self._index, len(self._index)
        at, odd = np.full((2, len(words)), -1, np.int64), []
        letters, symbols = [], []
        for k, word in enumerate(words):
            if plain := _PLAIN.fullmatch(word):
                letters.append(index.setdefault(plain[1].lower(), len(index)))
                symbols.append(index.setdefault(plain[2], len(index)) if plain[2] else -1)
            else:
                odd.append(k)
                letters.append(-1)
                symbols.append(-1)
        at[0], at[1] = letters, symbols
        ids, sizes = self._encode_parts(list(islice(index, known, None)))
        self._ids, self._sizes = np.concatenate([self._ids, ids]), np.concatenate([self._sizes, sizes])
        rest = [np.array(e.ids, np.uint32) for e in self._whole.encode_batch_fast([words[k] for k in odd], add_special_tokens=False)]
        at[0, odd] = np.arange(len(self._sizes), len(self._sizes) + len(odd))
        sizes = np.concatenate([self._sizes, np.array([len(r) for r in rest], np.int64), [0]])  # -1 is the empty part
        return gather(np.concatenate([self._ids, *rest]), sizes, at.T.ravel()), sizes[at].sum(axis=0)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, without special tokens added."""
        data = [t.encode() for t in texts]
        found = [hash_words(d, _CODES) for d in data]
        ends = np.cumsum([len(f.hashes) for f in found])
        hashes = np.concatenate([f.hashes for f in found])
        order = np.argsort(hashes)
        new = np.append(True, np.diff(hashes[order]) != 0)[: len(order)]
        word = np.empty(len(order), np.int64)
        word[order] = np.cumsum(new) - 1
        first = order[new]
        text = np.searchsorted(ends, first, side="right").tolist()
        starts, stops = (np.concatenate(x)[first].tolist() for x in ([f.starts for f in found], [f.ends for f in found]))
        words = [data[t][a:b].decode() for t, a, b in zip(text, starts, stops)]
        ids, sizes = self._encode_words(words)
        starts = np.cumsum(sizes) - sizes
        for own in np.split(word, ends[:-1]):
            yield gather(ids, sizes, own, starts)


def gather(values: np.ndarray, sizes: np.ndarray, rows: np.ndarray, starts: np.ndarray | None = None) -> np.ndarray:
    """The values of the given rows in a row, where row k has ``sizes[k]`` values."""
    starts = np.cumsum(sizes) - sizes if starts is None else starts
    own = sizes[rows]
    ends = np.cumsum(own)
    return values[np.repeat(starts[rows] - ends + own, own) + np.arange(ends[-1] if len(ends) else 0)]


def cut_pieces(docs: DataFrame, vocabulary: str, tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of every document: its ids and ``end_id``, cut every ``tokens`` ids.

    ``ids`` holds the token ids of a piece.  A null text counts as empty and
    gives one piece holding ``end_id`` alone.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, _GROUP_TEXTS):
                group = batch.slice(at, _GROUP_TEXTS)
                which, piece, parts = [], [], []
                for row, ids in enumerate(tokenizer.encode([t or "" for t in group.column("text").to_pylist()])):
                    ids = np.append(ids, end_id).astype(np.int32)
                    for k, start in enumerate(range(0, len(ids), tokens)):
                        which.append(row)
                        piece.append(k)
                        parts.append(ids[start : start + tokens])
                length = np.array([len(p) for p in parts], np.int64)
                ends = np.append(0, np.cumsum(length)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    group.column("doc_id").take(pa.array(which)), pa.array(piece, pa.int32()),
                    pa.array(np.array(piece, np.int64) * tokens), pa.array(length),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts))),
                ], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids array<int>"
    )


def digest_ids(pieces: DataFrame) -> DataFrame:
    """The pieces with ``ids_crc32``, the checksum of their little-endian 32-bit ids, in place of ``ids``."""
    rest = [name for name in pieces.columns if name != "ids"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            values = np.ascontiguousarray(ids.values.to_numpy(), "<i4")
            crc = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(crc, pa.int64())], [*rest, "ids_crc32"])

    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(rest).schema]
    return pieces.select(*rest, "ids").mapInArrow(digest, ", ".join([*kinds, "ids_crc32 long"]))


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, given piece lengths."""
    order = np.argsort(-lengths, kind="stable")
    limit = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights) / limit**2
    left = np.empty((3, len(lengths)))
    names = np.empty(len(lengths), np.int64)
    where, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    smallest = lengths.min(initial=capacity.tokens)
    opened = live = 0
    for count, k in enumerate(order):
        need = np.array([lengths[k], 1, lengths[k] ** 2], float)
        if np.any(need > limit):
            raise ValueError(f"a piece of {lengths[k]} tokens exceeds the capacity of a sequence")
        after = left[:, :live] - need[:, None]
        norm = np.where((after >= 0).all(axis=0), weights @ after**2, np.inf)
        at = int(norm.argmin()) if live else 0
        if not live or norm[at] == np.inf:
            at, live = live, live + 1
            left[:, at], names[at], opened = limit, opened, opened + 1
        where[k], offset[k] = names[at], capacity.tokens - left[0, at]
        left[:, at] -= need
        if left[0, at] < smallest or left[1, at] < 1:  # full: the last open sequence takes its place
            live -= 1
            left[:, at], names[at] = left[:, live], names[live]
    return where, offset


def pack_pieces(pieces: DataFrame, capacity: Capacity = Capacity()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Only the lengths are packed in blocks; all other columns are joined to the places found.
    """
    stored = settled(pieces.withColumn("_at", F.monotonically_increasing_id()), "pieces")
    blocks = max(1, -(-stored.count() // BLOCK_PIECES))
    blocked = stored.select("_at", "length", F.pmod(F.xxhash64("_at"), F.lit(blocks)).alias("_block"))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        where, offset = best_fit(block["length"].to_numpy(np.int64), capacity)
        first = int(block["_block"].iloc[0]) << 32
        return pd.DataFrame({"_at": block["_at"], "sequence_id": first + where, "offset": offset})

    placed = blocked.groupBy("_block").applyInPandas(pack, "_at long, sequence_id long, offset long")
    return stored.join(placed, "_at").drop("_at")

"""SentencePiece BPE encoding and decoding of whole text columns with NumPy.

The pieces and their scores come from a given model file. Encoding equals the library's:
the best-scored pair of neighbouring symbols that forms a piece is merged first, the
leftmost of equals, until no pair forms one; characters without a piece become their UTF-8
bytes. All distinct words of a batch are encoded together in rounds over flat symbol
arrays.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from stayframe.llm.words import in_pieces

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
#: Distinct words that a Python worker remembers before it starts anew.
REMEMBERED_WORDS = 400_000


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs values[start : start + length], one after the other."""
    ends = np.cumsum(lengths)
    return values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]


class Codec:
    """The vocabulary of a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = len(model)
        pieces = [model.id_to_piece(i) for i in range(size)]
        normal = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        ids = {pieces[i]: i for i in normal}
        if any(SPACE in p.lstrip(SPACE) for p in ids) or model.encode("  a") == model.encode("a"):
            raise ValueError(f"{model_file} joins words or changes spaces; words can't be encoded on their own")
        scores = np.array([model.get_score(i) for i in normal])
        order = np.unique(-scores, return_inverse=True)[1]
        self.size, self.rank = size, np.full(size, NO_PAIR, np.int32)
        self.rank[normal] = order
        self.char_id = np.full(0x110000, -1, np.int32)
        self.char_id[[ord(p) for p in ids if len(p) == 1]] = [i for p, i in ids.items() if len(p) == 1]
        self.byte_id = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

        splits = [(ids[p[:k]], ids[p[k:]], i) for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids]
        left, right, merged = np.array(splits or [(0, 0, 0)], np.int64).T
        by_key = np.argsort(left * size + right)
        self.pair_keys, self.pair_merged = (left * size + right)[by_key], merged[by_key].astype(np.int32)
        # All equal pairs of a word can merge at once, unless the result may merge again before the next of them.
        self.at_once = np.bincount(self.rank[normal])[np.minimum(self.rank, order.max())] == 1
        for part in (left, right):
            self.at_once[part[self.rank[merged] <= self.rank[part]]] = False
        # Line ends separate words as spaces do if no longer piece has them.
        lines = "" if any("\n" in p and len(p) > 1 for p in ids) else "\n"
        self.word = re.compile(f"{SPACE}*[^{SPACE}{lines}]+|{SPACE}+" + ("|\n" if lines else ""))

        self._forget()

        surface = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in range(size):
            if model.is_control(i):
                surface[i] = b""
            elif model.is_unknown(i):
                surface[i] = " ⁇ ".encode()
        for b, i in enumerate(self.byte_id):
            surface[i] = bytes([b])
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_length = np.array([len(s) for s in surface])
        self.surface_start = np.cumsum(self.surface_length) - self.surface_length
        self.begins_with_space = np.array([p.startswith(SPACE) for p in pieces])

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and id of the piece that each pair of neighbours forms; symbols from size on are characters without a piece."""
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        merged = self.pair_merged[at]
        known = (self.pair_keys[at] == keys) & (left < self.size) & (right < self.size)
        return np.where(known, self.rank[merged], NO_PAIR), merged

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one word after the other, and the number of ids of each."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbol = self.char_id[chars]
        symbol = np.where(symbol < 0, self.size + chars.astype(np.int32), symbol).astype(np.int32)
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done = []
        rank, merged = self._pairs(symbol[:-1], symbol[1:])
        rank = np.append(np.where(word[1:] == word[:-1], rank, NO_PAIR), NO_PAIR)[: len(symbol)]
        merged = np.append(merged, 0)[: len(symbol)]
        while len(symbol):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(first, append=len(word))
            best = np.repeat(np.minimum.reduceat(rank, first), sizes)
            open_ = best != NO_PAIR
            if not open_.all():
                done.append((word[~open_], symbol[~open_]))
                symbol, word, rank, merged, best = (x[open_] for x in (symbol, word, rank, merged, best))
                if not len(symbol):
                    break
            at = np.flatnonzero(rank == best)
            leftmost = np.diff(word[at], prepend=-1) != 0
            # Of overlapping equal pairs, every second one merges.
            run = np.diff(at, prepend=-2) != 1
            run_start = np.maximum.accumulate(np.where(run | leftmost, np.arange(len(at)), 0))
            at = at[leftmost | (self.at_once[merged[at]] & ((np.arange(len(at)) - run_start) % 2 == 0))]
            symbol[at] = merged[at]
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            symbol, word, rank, merged = (x[keep] for x in (symbol, word, rank, merged))
            at = at - np.arange(len(at))
            touched = np.zeros(len(symbol) + 1, bool)
            touched[at] = touched[at - 1] = True
            changed = np.flatnonzero(touched[:-1])
            rank[changed] = NO_PAIR
            changed = changed[changed < len(symbol) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed], merged[changed] = self._pairs(symbol[changed], symbol[changed + 1])
        word = np.concatenate([w for w, _ in done] or [word])
        symbol = np.concatenate([s for _, s in done] or [symbol])
        by_word = np.argsort(word, kind="stable")
        word, symbol = word[by_word], symbol[by_word]
        unknown = np.flatnonzero(symbol >= self.size)
        if len(unknown):
            spelled = [chr(c).encode() for c in (symbol[unknown] - self.size).tolist()]
            lengths = np.ones(len(symbol), np.int64)
            lengths[unknown] = [len(s) for s in spelled]
            is_byte = np.repeat(symbol >= self.size, lengths)
            word, symbol = np.repeat(word, lengths), np.repeat(symbol, lengths)
            symbol[is_byte] = self.byte_id[np.frombuffer(b"".join(spelled), np.uint8)]
        return symbol, np.bincount(word, minlength=len(words))

    def encode(self, texts: Iterator[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text; null texts have none."""
        for some in _runs(texts):
            if len(self.numbers) > REMEMBERED_WORDS:
                self._forget()
            known = len(self.numbers)
            found = [self.word.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in some]
            found = [np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)) for words in found]
            if len(self.numbers) > known:
                ids, lengths = self.encode_words(list(islice(self.numbers, known, None)))
                self.starts = np.append(self.starts, len(self.ids) + np.cumsum(lengths) - lengths)
                self.ids, self.lengths = np.append(self.ids, ids), np.append(self.lengths, lengths)
            for words in found:
                yield _gather(self.ids, self.starts[words], self.lengths[words])

    def _forget(self) -> None:
        """Begin the table of encoded words: a word's number tells where its ids are."""
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids, self.starts, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids of one text; bytes that aren't UTF-8 become replacement characters."""
        data = _gather(self.surface, self.surface_start[ids], self.surface_length[ids]).tobytes()
        return data[1 if len(ids) and self.begins_with_space[ids[0]] else 0 :].decode("utf-8", "replace")


@cache
def codec(model_file: str) -> Codec:
    """The codec of a model file, read once per process."""
    return Codec(model_file)


def _runs(texts: Iterator[str | None], chars: int = 1 << 22) -> Iterator[list[str | None]]:
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or "")
        if size >= chars:
            yield run
            run, size = [], 0
    if run:
        yield run


def _with_columns(df: DataFrame, source: str, columns: dict[str, T.DataType], values: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """df with new columns that values makes from source, a few rows at a time."""
    kept = [c for c in df.columns if c not in columns]
    schema = T.StructType([*(df.schema[c] for c in kept), *(T.StructField(c, kind) for c, kind in columns.items())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *values(batch.column(source))], schema.names)

    def add_to_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(in_pieces(batches, lambda batch: batch.column(source)))

    return df.mapInArrow(add_to_texts if isinstance(df.schema[source].dataType, T.StringType) else add, schema)


def _as_lists(ids: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *ids]), pa.int32()))


def encoded(df: DataFrame, model_file: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """df with the token ids of every whole text, without begin or end ids.

    Null and empty texts have no ids. A column that is called ids_column already is replaced.
    model_file is read where Spark's tasks run.
    """

    def ids(texts: pa.Array) -> list[pa.Array]:
        return [_as_lists(list(codec(model_file).encode(t.as_py() for t in texts)))]

    return _with_columns(df, text_column, {ids_column: T.ArrayType(T.IntegerType())}, ids)


def decoded(df: DataFrame, model_file: str, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """df with the text that the ids of each row stand for; null ids give an empty text.

    A column that is called text_column already is replaced.
    """

    def texts(lists: pa.Array) -> list[pa.Array]:
        return [pa.array([codec(model_file).decode(np.asarray(ids.values) if ids.is_valid else np.zeros(0, np.int64)) for ids in lists], pa.string())]

    return _with_columns(df, ids_column, {text_column: T.StringType()}, texts)


def round_trip(df: DataFrame, model_file: str, text_column: str = "text", ids_column: str = "ids", decoded_column: str = "decoded") -> DataFrame:
    """What encoded() and then decoded() give, by one Python process per task instead of two."""

    def both(texts: pa.Array) -> list[pa.Array]:
        ids = list(codec(model_file).encode(t.as_py() for t in texts))
        return [_as_lists(ids), pa.array(map(codec(model_file).decode, ids), pa.string())]

    return _with_columns(df, text_column, {ids_column: T.ArrayType(T.IntegerType()), decoded_column: T.StringType()}, both)

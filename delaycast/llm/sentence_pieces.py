"""Encoding texts as SentencePiece ids and back, with an automaton over all pieces."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from delaycast.llm.hashing import text_chunks

SPACE = "▁"  # stands for a space inside pieces
# Encoded words that a task remembers at most before it starts anew.
REMEMBERED = 500_000


class PieceModel:
    """Pieces and scores of a byte-pair SentencePiece model with byte fallback.

    One pass over a word visits, at each position, all pieces that end there,
    and extends the best encoding up to each piece's start. In a byte-pair model
    the best is what its merges, taken by score, would give. So a piece may
    follow another only if the merges of both together leave them apart; this
    holds for exactly one sequence of pieces.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.score = {}
        self.bytes = {}
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.pieces):
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i)):
                self.score[piece] = model.get_score(i)
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        byte_of = {i: bytes([b]) for b, i in self.bytes.items()}
        self.raw = pa.array([byte_of.get(i, piece.encode()) for i, piece in enumerate(self.pieces)], pa.large_binary())
        self.size = [len(piece) for piece in self.pieces]
        self.apart: dict[int, bool] = {}
        self.words: dict[str, list[int]] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        pair = [self.pieces[left], self.pieces[right]]
        parts = list("".join(pair))
        while len(parts) > 1:
            best = max(range(len(parts) - 1), key=lambda i: (self.score.get(parts[i] + parts[i + 1], float("-inf")), -i))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best: best + 2] = [parts[best] + parts[best + 1]]
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        self.apart[left << 32 | right] = parts == pair
        return parts == pair

    def _word(self, word: str) -> list[int]:
        # The piece that ends the best encoding up to each position; -1 after a character that no piece has.
        last = [-1] * (len(word) + 1)
        known = self.apart.get
        for end, (piece, size) in self.automaton.iter(word):
            end += 1
            if last[end] >= 0:
                continue
            before = last[end - size]
            if before >= 0:
                apart = known(before << 32 | piece)
                if not (self._stay_apart(before, piece) if apart is None else apart):
                    continue
            last[end] = piece
        ids: list[int] = []
        at = len(word)
        while at:
            piece = last[at]
            if piece >= 0:
                ids.append(piece)
                at -= self.size[piece]
            else:
                at -= 1
                ids += [self.bytes[b] for b in reversed(word[at].encode())]
        return ids[::-1]

    def _known(self, word: str) -> list[int]:
        ids = self.words.get(word)
        if ids is None:
            ids = self._word(word)
            if len(word) < 50:
                if len(self.words) >= REMEMBERED:
                    self.words.clear()
                self.words[word] = ids
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text; an empty or null one has none."""
        if not len(texts):
            return pa.array([], pa.list_(pa.int32()))
        texts = texts.cast(pa.large_string()).fill_null("")
        space, nothing = pa.scalar(SPACE, pa.large_string()), pa.scalar("", pa.large_string())
        marked = pc.binary_join_element_wise(pc.if_else(pc.equal(texts, nothing), nothing, space), pc.replace_substring(texts, " ", SPACE), nothing)
        # No piece has a space after another character, so each word is encoded alone, with the spaces before it.
        [(_, _, data, offsets)] = text_chunks(marked, marked.nbytes + 1)
        blank = np.zeros(len(data) + 3, dtype=bool)
        mark = SPACE.encode()
        blank[3:-2] = (data[:-2] == mark[0]) & (data[1:-1] == mark[1]) & (data[2:] == mark[2])
        first = blank[3:] & ~blank[:-3]
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        starts = np.flatnonzero(first)
        bounds = np.r_[starts, len(data)]
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        pieces = [self._known(w) for w in words.dictionary.to_pylist()]
        size = np.fromiter(map(len, pieces), np.int64, len(pieces))
        flat = np.fromiter(chain.from_iterable(pieces), np.int32, size.sum())
        word = words.indices.to_numpy()
        ends = np.r_[0, np.cumsum(size[word])]
        at = np.repeat((np.cumsum(size) - size)[word] - ends[:-1], size[word]) + np.arange(ends[-1])
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(starts, offsets)], pa.int32()), pa.array(flat[at]))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of ids that ``encode`` gave; null or no ids give an empty one."""
        size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        raw = self.raw.take(ids.flatten())
        ends = np.frombuffer(raw.buffers()[1], np.int64)[: len(raw) + 1]
        bounds = ends[np.r_[0, np.cumsum(size)]]
        texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), raw.buffers()[2]])
        try:
            texts = texts.cast(pa.large_string())
        except pa.ArrowInvalid:  # ids that leave a character's bytes incomplete
            texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.large_string())
        return pc.utf8_slice_codeunits(pc.replace_substring(texts, SPACE, " "), 1).cast(pa.string())


@lru_cache(maxsize=1)
def load(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(documents: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """All columns, plus ``ids``: the text's piece ids, as the model's own library gives them.

    A null or empty text has no ids. Every row is encoded alone, whatever
    repeats. An existing column ``ids`` is replaced. ``model_path`` must exist on every executor.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_path)
        for batch in batches:
            for first, end, _, _ in text_chunks(batch.column(text_col)):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns, model.encode(part.column(text_col))], names=[*part.schema.names, "ids"])

    rows = documents.drop("ids")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(encode, f"{fields}, ids array<int>")


def decode_ids(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """All columns, plus ``decoded``: the text of the ids; null or no ids give an empty text.

    Texts come back as they were, except that U+2581 becomes a space.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(model_path)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, model.decode(batch.column(ids_col))], names=[*batch.schema.names, "decoded"])

    rows = encoded.drop("decoded")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{fields}, decoded string")


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, ids, n_ids, exact``: ids of each text, and whether they decode to the same text."""
    encoded = encode_texts(documents.select("doc_id", "text"), model_path)
    return decode_ids(encoded, model_path).select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_ids"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its piece ids, their number, and whether they decode to the same text."""
    return encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_model())

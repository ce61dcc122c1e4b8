"""SentencePiece encoding and decoding, with giant documents split across tasks.

Encodes exactly as the ``sentencepiece`` library does for a byte-pair model.  No
piece contains a space after other characters, so ordinary documents are encoded
word by word.  A giant document is cut into chunks at arbitrary characters.  What
one chunk hands to the next is the boundary state: how many characters after the
cut the first token begins.  Each chunk yields its transfer matrix over these
states in max-plus form, 0 where the encoding leads from one state to another and
minus infinity elsewhere.  The products of the matrices from the left give every
chunk's entry state, and then all chunks are encoded independently.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.units import UnitEncoder
from vigia.llm.words import blocks, groups
from vigia.session import Workspace, table_path

CHUNK = 1 << 15
AHEAD = 256
SPACE = "▁"
UNITS = r" *[^ \n]+|\n| +"
CACHED_WORDS = 250_000  # about 50 MB in each task


class PieceModel:
    """A byte-pair SentencePiece model, encoding without a space put in front."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        merged = [p for i, p in enumerate(pieces) if len(p) > 1 and not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in merged):
            raise ValueError("the model has pieces across spaces or lines, so words can't be encoded on their own")
        self.states = max(map(len, merged), default=1)
        self.raw = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else b"" if model.is_control(i)
                    else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        # A line break keeps the model's own leading space off the unit; both are cut away.
        self.bare = lambda unit: model.encode("\n" + unit)[2:]
        self.encode = UnitEncoder(UNITS, self.bare, cached=CACHED_WORDS)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids`` without the space that every encoding begins with."""
        return b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]

    def transfer(self, text: str, cut: int) -> np.ndarray:
        """Max-plus matrix of a chunk that ends at ``cut``; ``text`` looks beyond it.

        Row i stands for a first token at character i, column j for the first token
        boundary j characters after the cut.  Only the word at the cut matters,
        unless the whole chunk lies within one word.
        """
        matrix = np.full((self.states, self.states), -np.inf, np.float32)
        word = max((m.start() for m in re.finditer(UNITS, text[:cut + 1]) if m.start() <= cut), default=0)
        exits: dict[int, int] = {}
        for entry in range(self.states):
            at = min(max(entry, word), cut)
            if at not in exits:
                tail, before = text[at:].encode(), len(text[at:cut].encode())
                ends = np.cumsum([0, *(len(self.raw[t]) for t in self.encode(text[at:]).tolist())])
                end = int(ends[min(np.searchsorted(ends, before), len(ends) - 1)])
                exits[at] = len(tail[before:end].decode("utf-8", "ignore"))
            matrix[entry, min(exits[at], self.states - 1)] = 0
        return matrix

    def joins(self, left: int, right: int) -> bool:
        """Whether two adjacent tokens stay apart when encoded together.  A token
        sequence is the encoding of its text exactly if all its neighbours do."""
        pair = self.raw[left] + self.raw[right]
        try:
            return self.bare(pair.decode()) == [left, right]
        except UnicodeDecodeError:  # single bytes of a character never merge
            return True


@lru_cache(maxsize=1)
def _model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


@contextmanager
def _loaded(model_file: str) -> Iterator[PieceModel]:
    """The model for one task.  Python workers outlive their tasks, so they keep the
    model but not the words that it met."""
    model = _model(model_file)
    try:
        yield model
    finally:
        model.encode.forget()


def _spaced(text: str | None) -> str:
    """The text as the model reads it: its space mark is a space, and one leads."""
    return " " + text.replace(SPACE, " ") if text else ""


def _lists(ids: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([*ids, np.zeros(0, "<u4")]).view("<i4"))


def _encoded(block: pa.RecordBatch, ids: list[np.ndarray], model: PieceModel) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        block.column("doc_id"), pa.array(map(len, ids), pa.int64()), _lists(ids), pa.array(map(model.decode, ids), pa.string()),
    ], ["doc_id", "n_pieces", "piece_ids", "decoded"])


def _whole(model_file: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _loaded(model_file) as model:
            for block in blocks(batches, "text", 1 << 20):
                yield _encoded(block, [model.encode(_spaced(t)) for t in block.column("text").to_pylist()], model)

    return encode


def _transfers(model_file: str, chunk: int):
    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _loaded(model_file) as model:
            for batch in batches:
                matrices = [model.transfer(t, min(chunk, len(t))).tobytes() for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("text_key"), batch.column("part"), pa.array(matrices, pa.binary())],
                                                 ["text_key", "part", "matrix"])

    return transfer


def _entry_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entry and exit state of each chunk, from the products of all matrices before it."""
    for parts in groups(batches, "text_key"):
        matrices = [np.frombuffer(m.as_buffer(), np.float32) for m in parts["matrix"]]
        matrices = [m.reshape(int(len(m) ** 0.5), -1) for m in matrices]
        products = accumulate(matrices, lambda a, b: (a[:, :, None] + b[None]).max(1))
        exits = [int(p[0].argmax()) for p in products]
        states = [pa.array([0, *exits[:-1]], pa.int32()), pa.array(exits, pa.int32())]
        yield from pa.table([parts["text_key"], parts["part"], *states], ["text_key", "part", "entry", "exit"]).to_batches()


def _backtrace(model_file: str, chunk: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _loaded(model_file) as model:
            for batch in batches:
                rows = zip(*(batch.column(c).to_pylist() for c in ("text", "entry", "exit")))
                ids = [model.encode(t[entry:chunk + end]) for t, entry, end in rows]
                yield pa.RecordBatch.from_arrays([batch.column("text_key"), batch.column("part"), _lists(ids)], ["text_key", "part", "ids"])

    return encode


def _assembled(model_file: str):
    """Joins the chunks of each document; a document with a doubtful seam, possible
    only within a word longer than the look-ahead, is encoded again in one piece."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _loaded(model_file) as model:
            for block in blocks(batches, "text", 1 << 20):
                ids = []
                for text, parts in zip(block.column("text").to_pylist(), block.column("parts").to_pylist()):
                    parts = [np.array(p["ids"], "<u4") for p in parts if p["ids"]]
                    sound = all(model.joins(int(a[-1]), int(b[0])) for a, b in zip(parts, parts[1:]))
                    ids.append(np.concatenate(parts) if sound else model.encode(_spaced(text)))
                yield _encoded(block, ids, model)

    return assemble


def encode_pieces(docs: DataFrame, model_file: str, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``piece_ids`` and ``decoded`` (the text read back from
    the ids) for each row of ``docs`` (``doc_id``, ``text``).

    Texts of more than ``chunk`` characters are split; equal ones are encoded once.
    A NULL or empty text has no pieces and decodes to an empty text.  Decoding gives
    the text itself, except that the model's own space mark comes back as a space.
    """
    docs = docs.select("doc_id", "text")
    result = "doc_id long, n_pieces long, piece_ids array<int>, decoded string"
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = docs.where(~giant).mapInArrow(_whole(model_file), result)

    long = docs.where(giant).withColumn("text_key", F.md5(F.col("text").cast("binary")))
    spaced = F.concat(F.lit(" "), F.translate("text", SPACE, " "))
    parts = (long.dropDuplicates(["text_key"]).withColumn("text", spaced)
             .select("text_key", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))).alias("part"))
             .select("text_key", "part", F.substring("text", F.col("part") * chunk + 1, F.lit(chunk + AHEAD)).alias("text"))
             .repartition("text_key", "part"))
    parts = Workspace(docs.sparkSession).checkpoint(parts)
    states = (parts.mapInArrow(_transfers(model_file, chunk), "text_key string, part int, matrix binary")
              .repartition("text_key").sortWithinPartitions("text_key", "part")
              .mapInArrow(_entry_states, "text_key string, part int, entry int, exit int"))
    pieces = (parts.join(states, ["text_key", "part"])
              .mapInArrow(_backtrace(model_file, chunk), "text_key string, part int, ids array<int>")
              .groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("parts")))
    return short.unionByName(long.join(pieces, "text_key").mapInArrow(_assembled(model_file), result))


def run_sentence_pieces(spark, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Encodes all documents and decodes them again.  ``model_file`` defaults to
    ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(spark.read.parquet(table_path(tables_dir, "documents")), model_file)

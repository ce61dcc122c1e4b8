"""Token ids as length-delimited binary records with checksums and an offset index.

A record is framed as in the TFRecord format: payload bytes (unsigned 64-bit),
masked CRC-32C of that length, payload, masked CRC-32C of the payload; all
little-endian.  The payload holds the ids of one document, in 16 bits each where
the vocabulary allows it, else in 32.  Beside each ``part-N.rec`` lies a
``part-N.idx`` with (doc_id, offset, payload bytes) as signed 64-bit integers, so
single records can be read in any order.
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.units import UnitEncoder
from vigia.llm.words import blocks
from vigia.session import Workspace, table_path

# Words, final commas and stops, and white space; the tokenizer's own pattern cuts there too.
UNITS = r" ?\S*[^\W\d_](?=[.,](?:\s|\Z))|[.,](?=\s|\Z)| ?\S+|\s+(?!\S)|\s+"
# White space to Python but not to the tokenizer.
SEPARATORS = "[\x1c-\x1f]"
NO_ID = -(1 << 63)
KEPT_WORDS = 500_000  # about 100 MB in each Python worker
_STEP = 256


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """CRC-32C of two bytes at once, and the effect of ``_STEP`` zero pairs."""
    pair = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        pair = np.where(pair & 1, (pair >> 1) ^ np.uint32(0x82F63B78), pair >> 1)
    state = np.concatenate([np.arange(256, dtype=np.uint32) << np.uint32(8 * i) for i in range(4)])
    for _ in range(_STEP):
        state = pair[state & 0xFFFF] ^ (state >> 16)
    return pair, state.reshape(4, 256)


_PAIR, _ZEROS = _crc_tables()


def masked_crc32c(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of consecutive records of ``counts`` 16-bit words each.

    Records are padded in front to whole steps, which leaves a zero state as it
    is; all steps advance side by side and are then chained for each record.
    """
    counts = np.asarray(counts, np.int64)
    steps = np.maximum(1, -(-(counts + 2) // _STEP))
    row = np.cumsum(steps) - steps
    first = (row + steps) * _STEP - counts
    flat = np.zeros(int(steps.sum()) * _STEP, np.uint32)
    flat[np.arange(len(words)) + np.repeat(first - (np.cumsum(counts) - counts), counts)] = words
    long = counts >= 2
    flat[first[long]] ^= 0xFFFF  # the initial state of all ones
    flat[first[long] + 1] ^= 0xFFFF
    state = np.zeros(len(flat) // _STEP, np.uint32)
    for column in np.ascontiguousarray(flat.reshape(-1, _STEP).T):
        state = _PAIR[(state ^ column) & 0xFFFF] ^ (state >> 16)
    crc = np.zeros(len(counts), np.uint32)
    for k in range(int(steps.max(initial=0))):
        on = steps > k
        s = crc[on]
        crc[on] = _ZEROS[0][s & 255] ^ _ZEROS[1][s >> 8 & 255] ^ _ZEROS[2][s >> 16 & 255] ^ _ZEROS[3][s >> 24] ^ state[row[on] + k]
    one = counts == 1
    ones = np.uint32(0xFFFFFFFF)
    crc[one] = _PAIR[(ones ^ flat[first[one]]) & 0xFFFF] ^ (ones >> 16)
    crc[counts == 0] = ones
    crc ^= ones
    return ((crc >> 15) | (crc << 17)) + np.uint32(0xA282EAD8)


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(256 + i) for i, b in enumerate(others)}


def text_encoder(tokenizer) -> Callable[[str], np.ndarray]:
    """Encodes as ``tokenizer`` does without special tokens, word by word.

    Letters after at most one space are a single word to the tokenizer, so they
    go straight to its model; anything else takes its whole path.
    """
    letters = _byte_letters()

    def unit(u: str) -> list[int]:
        if u.removeprefix(" ").isalpha():
            written = u.replace(" ", letters[32]) if u.isascii() else u.encode().decode("latin-1").translate(letters)
            return [t.id for t in tokenizer.model.tokenize(written)]
        return tokenizer.encode(u, add_special_tokens=False).ids

    return UnitEncoder(UNITS, unit, SEPARATORS, marks=string.punctuation, cached=KEPT_WORDS)


@lru_cache(maxsize=1)
def _loaded(tokenizer_file: str, changed: int) -> tuple[Callable[[str], np.ndarray], np.dtype]:
    """The encoder and the type of its ids, kept between the tasks of a Python worker so
    that later ones find their frequent words encoded."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
    return text_encoder(tokenizer), np.dtype("<u2" if tokenizer.get_vocab_size() <= 1 << 16 else "<u4")


def _writer(folder: str, tokenizer_file: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, kind = _loaded(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns)
        store, root = fs.FileSystem.from_uri(folder)
        task = TaskContext.get()
        name, attempt = f"{root}/part-{task.partitionId():06d}", f".{task.taskAttemptId()}"
        at = rows = tokens = 0
        with store.open_output_stream(name + attempt) as out, store.open_output_stream(name + attempt + ".idx") as index:
            for block in blocks(batches, "text", 1 << 20):
                texts = [t or "" for t in block.column("text").to_pylist()]
                ids = [np.append(encode(t), end_id).astype(kind) for t in texts]
                sizes = np.array([x.nbytes for x in ids], "<u8")
                head = masked_crc32c(sizes.view("<u2"), np.full(len(ids), 4)).astype("<u4")
                body = masked_crc32c(np.concatenate(ids).view("<u2"), sizes // 2).astype("<u4")
                for size, h, x, b in zip(sizes, head, ids, body):
                    out.write(b"".join((size.tobytes(), h.tobytes(), x.tobytes(), b.tobytes())))
                offsets = at + np.cumsum(sizes + 16) - sizes - 16
                keys = block.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
                index.write(np.stack([keys, offsets.astype(np.int64), sizes.astype(np.int64)], 1).astype("<i8").tobytes())
                at, rows, tokens = int(offsets[-1] + sizes[-1] + 16), rows + len(ids), tokens + sum(map(len, ids))
        store.move(name + attempt, name + ".rec")  # complete files only, also when a task is run again
        store.move(name + attempt + ".idx", name + ".idx")
        yield pa.RecordBatch.from_pydict({"part": [task.partitionId()], "rows": [rows], "tokens": [tokens], "width": [kind.itemsize]})

    return write


def write_token_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0) -> list[dict]:
    """Encodes ``docs`` (``doc_id``, ``text``) and writes them in ascending order of
    ``doc_id`` over all parts, NULL ids first.  Returns one entry for each part:
    ``part``, ``rows``, ``tokens``, ``width`` (bytes of an id) and ``start``
    (ids in all earlier parts).

    Each document ends with ``end_id``; a NULL or empty text has only that.  Rows
    with equal ids keep a record each.  ``folder`` must be reachable by all
    executors; an empty table writes at most empty parts.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    written = ordered.mapInArrow(_writer(folder, tokenizer_file, end_id), "part long, rows long, tokens long, width long").collect()
    start, parts = 0, []
    for p in sorted(written, key=lambda p: p["part"]):
        parts.append({**p.asDict(), "start": start})
        start += p["tokens"]
    return parts


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for part in (p for batch in batches for p in batch.to_pylist()):
            name, start, kind = f"{root}/part-{part['part']:06d}", part["start"], f"<u{part['width']}"
            with store.open_input_stream(name + ".idx") as index, store.open_input_stream(name + ".rec", buffer_size=1 << 20) as records:
                while entries := index.read(24 * 256):
                    entries = np.frombuffer(entries, "<i8").reshape(-1, 3)
                    sizes = entries[:, 2]
                    raw = [records.read(int(n) + 16) for n in sizes]
                    ids = [np.frombuffer(r, kind, offset=12, count=int(n) // part["width"]) for r, n in zip(raw, sizes)]
                    heads = np.frombuffer(b"".join(r[:8] for r in raw), "<u2")
                    stated = np.frombuffer(b"".join(r[8:12] + r[-4:] for r in raw), "<u4").reshape(-1, 2)
                    body = np.concatenate(ids).view("<u2")
                    if not (np.array_equal(heads.view("<u8").astype(np.int64), sizes)
                            and np.array_equal(stated[:, 0], masked_crc32c(heads, np.full(len(raw), 4)))
                            and np.array_equal(stated[:, 1], masked_crc32c(body, sizes // 2))):
                        raise ValueError(f"damaged record in {name}.rec")
                    counts = np.array([len(x) for x in ids])
                    starts = start + np.cumsum(counts) - counts
                    start = int(starts[-1] + counts[-1])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(entries[:, 0], mask=entries[:, 0] == NO_ID), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()),
                        pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in ids], pa.int64()),
                    ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read


def read_token_records(spark, folder: str, parts: list[dict]) -> DataFrame:
    """Reads records back, checks every checksum, and returns for each document
    ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as unsigned 32-bit integers)."""
    schema = "part long, rows long, tokens long, width long, start long"
    rows = [tuple(p[c] for c in ("part", "rows", "tokens", "width", "start")) for p in parts if p["rows"]]
    listed = spark.createDataFrame(spark.sparkContext.parallelize(rows, max(1, len(rows))), schema)
    return listed.mapInArrow(_reader(folder), "doc_id long, start long, n_tokens long, ids_crc32 long")


def run_token_records(spark, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encodes all documents into binary records and reads them back.

    ``tokenizer_file`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = Workspace.for_tables(spark, tables_dir).path(f"token_records/{uuid.uuid4().hex}")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return read_token_records(spark, folder, write_token_records(docs, folder, tokenizer_file))

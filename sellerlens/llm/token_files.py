"""Compact binary files of token ids.

Documents are tokenized in order of their ids and written as blocks. Every
block ranks its ids by frequency, so common tokens get small numbers, and
stores the ranks in one to four bytes each. The lengths, two bits per token,
stand apart from the bytes in control bytes, so a block is decoded by table
lookup without a loop over tokens.

Block, little-endian: the mark ``TOKB``; four counts (documents, tokens,
distinct ids, data bytes) as 32-bit integers; document ids (64 bits each);
tokens per document (32 bits each); the distinct ids by falling frequency
(32 bits each); control bytes, four tokens in each; data bytes. A file is a
sequence of blocks.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARK = b"TOKB"
HEADER = struct.Struct("<4s4I")
#: A block is closed once it holds this many tokens.
BLOCK_TOKENS = 2_000_000
#: Documents whose pieces are encoded together.
TOGETHER = 5000
#: Ids below this number are counted in an array, which is faster than sorting them.
COUNTED_IDS = 1 << 24
#: Once the ids of more pieces of text than this are remembered, they are collected anew.
MOST_PIECES = 2_000_000
#: Byte lengths of the four tokens of each control byte.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
#: What a byte of UTF-8 text can be: a blank, a line end, an ASCII letter, a mark that ends a part of a sentence or a
#: line, the last byte of a character other than ASCII white space, a later byte of a character, the first byte of one
#: that may be white space beyond ASCII, and the first byte of one that is no white space.
BLANK, LINE_END, LETTER, STOP, SOLID, INNER, DOUBTFUL, STARTS = (1 << i for i in range(8))
KINDS = np.zeros(256, np.uint8)
KINDS[ord(" ")] = BLANK
KINDS[ord("\n")] = LINE_END
KINDS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] |= LETTER
KINDS[list(b".,;:!?\n")] |= STOP
KINDS[0x21:0x7F] |= SOLID | STARTS
KINDS[0x80:0xC0] |= SOLID | INNER
KINDS[0xC3:0xF5] |= STARTS
KINDS[[0xC2, 0xE1, 0xE2, 0xE3]] = DOUBTFUL


def encode_block(doc_ids: list[int], docs: list[np.ndarray]) -> bytes:
    """One block of documents, each an array of token ids."""
    tokens = np.concatenate(docs).astype(np.uint32)
    if tokens.max(initial=0) < COUNTED_IDS:
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        which, times = np.zeros(len(counts), np.uint32), counts[ids]
        which[ids] = np.arange(len(ids), dtype=np.uint32)
        which = which[tokens]
    else:
        ids, which, times = np.unique(tokens, return_inverse=True, return_counts=True)
    order = np.argsort(-times, kind="stable")
    rank = np.empty(len(ids), np.uint32)
    rank[order] = np.arange(len(ids), dtype=np.uint32)
    ranks = rank[which]
    lengths = 1 + (ranks > 0xFF) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) < lengths[:, None]]
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[:len(ranks)] = lengths - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    return b"".join((HEADER.pack(MARK, len(docs), len(tokens), len(ids), len(data)), np.array(doc_ids, "<i8").tobytes(),
                     np.array([len(d) for d in docs], "<u4").tobytes(), ids[order].astype("<u4").tobytes(), control.tobytes(), data.tobytes()))


def read_blocks(file) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(document ids, tokens per document, token ids)`` of every block of an open file."""
    while header := file.read(HEADER.size):
        mark, n_docs, n, n_ids, n_data = HEADER.unpack(header)
        if mark != MARK:
            raise ValueError("not a block of token ids")
        take = lambda kind, count: np.frombuffer(file.read(count * np.dtype(kind).itemsize), kind)
        doc_ids, sizes, ids = take("<i8", n_docs), take("<u4", n_docs), take("<u4", n_ids)
        lengths = LENGTHS[take("u1", -(-n // 4))].reshape(-1)[:n]
        data = np.concatenate((take("u1", n_data), np.zeros(3, np.uint8)))
        at = np.cumsum(lengths) - lengths
        ranks = data[at].astype(np.uint32)
        for k in range(1, 4):
            longer = np.flatnonzero(lengths > k)
            ranks[longer] |= data[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
        yield doc_ids, sizes, ids[ranks]


def cut_pieces(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """Pieces of all texts in order, and how many pieces come before each text and after the last.

    A byte-level vocabulary has no token that reaches from a character across
    a single blank, from a letter into the end of a sentence or a line, or
    from a single line end into the next line. The pieces between such places
    therefore give the ids of the whole text. White space beyond ASCII is
    never next to a cut.
    """
    raw = [(text or "").encode() for text in texts]
    ends = np.cumsum([0, *map(len, raw)])
    data = np.frombuffer(b"".join(raw), np.uint8)
    # Three bytes of no kind stand before the first and one after the last, so that all have neighbours.
    kinds = np.concatenate((np.zeros(3, np.uint8), KINDS[data], np.zeros(1, np.uint8)))

    def near(place: int, kind: int) -> np.ndarray:
        """Whether the byte so many places after each one is of a kind."""
        return kinds[3 + place:3 + place + len(data)] & kind != 0

    # Whether a character of several bytes is white space shows in its first byte, one or two before its last.
    solid = near(-1, SOLID) & ~(near(-1, INNER) & (near(-2, DOUBTFUL) | near(-3, DOUBTFUL)))
    cut = np.append(solid & near(0, BLANK) & near(1, STARTS) | near(-1, LETTER) & near(0, STOP), False)
    cut[1:-1] |= solid[:-1] & near(-1, LINE_END)[1:] & near(0, STARTS)[1:]
    cut[ends] = True
    bounds = np.flatnonzero(cut)
    pieces = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    return pieces, np.searchsorted(bounds, ends)


class _Pieces:
    """Token ids of pieces of text; they repeat so often that most are found here."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # One task has one core; without threads the library also stays safe to use in forked workers.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self):
        self.known, self.ids, self.sizes = pa.array([], pa.large_string()), np.empty(0, np.uint32), np.empty(0, np.int64)

    def _find(self, pieces: pa.Array) -> np.ndarray:
        """Numbers of distinct pieces among the known ones; those not seen before are encoded together and added."""
        if len(self.known) > MOST_PIECES:
            self._forget()
        numbers = pc.fill_null(pc.index_in(pieces, value_set=self.known), -1).to_numpy().copy()
        missing = numbers < 0
        numbers[missing] = len(self.known) + np.arange(missing.sum())
        new = pieces.filter(pa.array(missing))
        found = self.tokenizer.encode(new.to_pylist(), is_pretokenized=True, add_special_tokens=False)
        self.known = pa.concat_arrays([self.known, new])
        self.ids = np.concatenate((self.ids, np.array(found.ids, np.uint32)))
        self.sizes = np.concatenate((self.sizes, np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))))
        return numbers

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text."""
        pieces, before = cut_pieces(texts)
        coded = pieces.dictionary_encode()
        which = self._find(coded.dictionary)[coded.indices.to_numpy()]
        starts, sizes = (np.cumsum(self.sizes) - self.sizes)[which], self.sizes[which]
        ends = np.cumsum(np.append(0, sizes))
        ids = self.ids[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(ids, ends[before[1:-1]])


@lru_cache(maxsize=2)
def _pieces(path: str) -> _Pieces:
    return _Pieces(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 0) -> list[dict]:
    """Tokenize all texts into files under ``folder``; every document ends with ``end_id``.

    ``folder`` is a path or address that all executors can write to, and
    ``tokenizer`` the path of a byte-level vocabulary file on them. Returns
    name, documents and tokens of each file in order; document ids rise from
    file to file. A null text has only its end. Rows with a null id come
    first, under the smallest 64-bit number. An empty table writes no file.
    Ids other than whole numbers have no place in the files and raise an error.
    """
    if not isinstance(docs.schema[id_col].dataType, T.IntegralType):
        raise TypeError(f"token files hold whole numbers as document ids; {id_col} is {docs.schema[id_col].dataType.simpleString()}")

    def write(batches):
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        name = f"part-{task.partitionId():06d}.tokens"
        draft = f"{root}/.{name}-{task.taskAttemptId()}"
        pieces, end, n_docs, n_tokens = _pieces(tokenizer), np.array([end_id], np.uint32), 0, 0
        out, doc_ids, block, size = None, [], [], 0
        for part in (batch.slice(i, TOGETHER) for batch in batches for i in range(0, batch.num_rows, TOGETHER)):
            for doc_id, ids in zip(part[0].to_pylist(), pieces.encode(part[1].to_pylist())):
                out = out or store.open_output_stream(draft)
                block.append(np.concatenate((ids, end)))
                doc_ids.append(doc_id)
                size += len(block[-1])
                if size >= BLOCK_TOKENS:
                    out.write(encode_block(doc_ids, block))
                    n_docs, n_tokens = n_docs + len(block), n_tokens + size
                    doc_ids, block, size = [], [], 0
        if block:
            out.write(encode_block(doc_ids, block))
        if out:
            out.close()
            # A task that runs twice writes the same file twice; the last one finished stays.
            store.move(draft, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "documents": [n_docs + len(block)], "tokens": [n_tokens + size]})

    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(-2 ** 63)).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = ordered.mapInArrow(write, "file string, documents long, tokens long").collect()
    return [r.asDict() for r in sorted(files, key=lambda r: r.file)]


def read_token_files(spark, folder: str, files: list[dict]) -> DataFrame:
    """Read files back: ``doc_id``, ``start`` (tokens before the document), ``n_tokens`` and ``ids_crc32``.

    The checksum is taken over the ids as little-endian 32-bit integers.
    """
    start, table = 0, []
    for f in files:
        table.append((f["file"], start))
        start += f["tokens"]

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, at in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                with store.open_input_stream(f"{root}/{name}") as file:
                    for doc_ids, sizes, tokens in read_blocks(file):
                        ends = np.cumsum(sizes, dtype=np.int64)
                        raw = memoryview(tokens.astype("<u4").tobytes())
                        sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                        yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, "start": at + ends - sizes, "n_tokens": sizes.astype(np.int64), "ids_crc32": sums})
                        at += len(tokens)

    places = spark.createDataFrame(table, "file string, start long").repartition(max(1, len(table)), "file")
    return places.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

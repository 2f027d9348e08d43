"""Packing tokenized documents into training sequences of bounded length.

Each partition packs its documents as they come, with a fixed number of open
windows.  A document that is longer than a window first fills whole windows of
its own.  What remains goes to the open window that it fills best; when it fits
in none, it tops up the fullest window, which is then closed, and the rest is
placed again.  At the end of the partition the open windows are merged, so that
at most one sequence per partition is not full.  No rows are shuffled and a
task holds one document and the open windows, however large the input is.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from statlake.llm.texts import RowBuffer, python_rows
from statlake.sources.tables import read_input

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 32
END_OF_DOCUMENT = 0
# How byte-level BPE splits a text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Runs of so many blanks, or of so many other characters, are not given to the faster encoder.
LONG_RUN = 10_000
PIECES = pa.schema([(name, pa.int64()) for name in (
    "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


class TokenEncoder:
    """The ids that a byte-level BPE tokenizer (``definition``, its JSON file as text) gives to texts.

    ``tiktoken`` finds them several times faster than ``tokenizers``, but doesn't
    know special tokens and fails on very long runs of blanks.  Texts with any of
    these, or with a word as long, are left to ``tokenizers``.
    """

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        special = [token["content"] for token in parsed["added_tokens"]]
        self.exact = Tokenizer.from_str(definition)
        self.fast = tiktoken.Encoding("bytes", pat_str=WORD_PATTERN, special_tokens={}, mergeable_ranks=byte_ranks(
            {token: i for token, i in parsed["model"]["vocab"].items() if token not in special}))
        self.unusual = re.compile("|".join([*map(re.escape, special), rf"(?<!\s)\s{{{LONG_RUN}}}", rf"(?<!\S)\S{{{LONG_RUN}}}"]))

    def __call__(self, text: str) -> list[int]:
        if self.unusual.search(text):
            return self.exact.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)


def byte_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The ids of a vocabulary by the bytes of its tokens; ids rise in merge order, so they serve as merge ranks.

    The file writes each byte as one printable character: printable Latin-1
    characters stand for themselves, the other bytes follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in plain}
    byte_of.update({chr(0x100 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))})
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


class OpenWindows:
    """The open windows of one partition; ``add`` yields the pieces of every window that closes."""

    def __init__(self, size: int, count: int, first_id: int):
        self.size, self.count, self.next_id = size, count, first_id
        self.windows: list[tuple[int, list]] = []

    def _close(self, pieces: list) -> Iterator[tuple]:
        sequence, self.next_id, offset = self.next_id, self.next_id + 1, 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, sequence, offset
            offset += len(ids)

    def add(self, doc_id, start: int, ids: np.ndarray, total: int) -> Iterator[tuple]:
        while len(ids) >= self.size:
            yield from self._close([(doc_id, start, ids[:self.size], total)])
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            fitting = [i for i, (used, _) in enumerate(self.windows) if used + len(ids) <= self.size]
            if fitting:
                best = max(fitting, key=lambda i: self.windows[i][0])
            elif len(self.windows) < self.count:
                self.windows.append((0, []))
                best = len(self.windows) - 1
            else:
                best = max(range(len(self.windows)), key=lambda i: self.windows[i][0])
            used, pieces = self.windows[best]
            taken = ids[:self.size - used]
            pieces.append((doc_id, start, taken, total))
            start, ids, used = start + len(taken), ids[len(taken):], used + len(taken)
            if used == self.size:
                del self.windows[best]
                yield from self._close(pieces)
            else:
                self.windows[best] = (used, pieces)

    def finish(self) -> Iterator[tuple]:
        """Merge what is still open; only the last sequence may have room left."""
        left, self.windows, self.count = self.windows, [], 1
        for _, pieces in sorted(left, key=lambda w: -w[0]):
            for piece in pieces:
                yield from self.add(*piece)
        for _, pieces in self.windows:
            yield from self._close(pieces)


def pack_documents(docs: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS,
                   open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Every token of every document, as pieces placed in sequences of at most ``sequence_tokens`` ids.

    ``tokenizer`` is the definition of a byte-level BPE tokenizer (see
    ``tokenizer_definition``).  Each document ends with id 0; a NULL or empty text is that id alone, and a
    document with a NULL id is packed like any other.  Repeated rows are
    packed as often as they occur, and an empty table gives no pieces.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """

    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = TokenEncoder(definition.value)
        windows = OpenWindows(sequence_tokens, open_windows, TaskContext.get().partitionId() << 40)
        out = RowBuffer(PIECES)
        for doc_id, text in python_rows(batches):
            ids = np.array([*encode(text or ""), END_OF_DOCUMENT], dtype="<u4")
            out.rows.extend(windows.add(doc_id, 0, ids, len(ids)))
            yield from out.batches()
        out.rows.extend(windows.finish())
        yield from out.batches(last=True)

    return docs.select("doc_id", "text").mapInArrow(pack, from_arrow_schema(PIECES))


def tokenizer_definition(path: str | None = None) -> str:
    """The contents of a tokenizer file, by default byte_bpe_50k.json in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, packed into sequences of at most 1024 tokens."""
    return pack_documents(read_input(spark, data_dir, "documents"), tokenizer_definition())

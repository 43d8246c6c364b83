"""Token ids in Arrow files of equal-length sequences.

A data file is an Arrow IPC file whose batches have two fixed-size-list columns:
``tokens`` (the ids; 16 bits each where the vocabulary allows it) and ``mask``
(false where the last sequence is padding). All rows have one length, so a
reader finds any sequence by arithmetic and gets it from the memory-mapped file
without a copy. Documents follow each other without gaps, in ascending id
order, within a file and from file to file. Beside each data file lies a
``.documents`` file: the id, first token and number of tokens of each document.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillflow.llm.encoding import encoder, portions
from tillflow.llm.storage import create_file, new_folder, open_file, stored

FILES = "part int, path string, n_documents long, n_tokens long"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


class SequenceWriter:
    """Writes a stream of token ids as sequences of one length."""

    def __init__(self, path: str, length: int, dtype: str, batch_rows: int = 256):
        self.length, self.dtype, self.batch_rows = length, np.dtype(dtype), batch_rows
        item = pa.from_numpy_dtype(self.dtype)
        self.schema = pa.schema(
            [("tokens", pa.list_(item, length)), ("mask", pa.list_(pa.bool_(), length))]
        )
        self.sink = create_file(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.n_waiting = 0

    def add(self, tokens: np.ndarray) -> None:
        self.waiting.append(tokens.astype(self.dtype))
        self.n_waiting += len(tokens)
        whole = self.length * self.batch_rows
        if self.n_waiting >= whole:
            ids = np.concatenate(self.waiting)
            full = len(ids) // whole * whole
            for start in range(0, full, whole):
                self._write(ids[start : start + whole], whole)
            self.waiting, self.n_waiting = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        columns = [ids, np.arange(len(ids)) < n_real]
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(c), self.length) for c in columns]
        self.file.write_batch(pa.RecordBatch.from_arrays(lists, schema=self.schema))

    def close(self) -> None:
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.file.close()
        self.sink.close()


class SequenceFile:
    """Random access to the sequences of a data file and to any run of its tokens."""

    def __init__(self, path: str):
        self.file = pa.ipc.open_file(open_file(path))
        self.length = self.file.schema.field("tokens").type.list_size
        self.batch_rows = self.file.get_batch(0).num_rows if self.file.num_record_batches else 1
        self.last: tuple[int, pa.RecordBatch | None] = (-1, None)

    def _batch(self, number: int) -> pa.RecordBatch:
        if self.last[0] != number:
            self.last = (number, self.file.get_batch(number))
        return self.last[1]

    def __getitem__(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids (a view of the file) and the mask of one sequence."""
        batch = self._batch(row // self.batch_rows)
        tokens, mask = (column[row % self.batch_rows].values for column in batch.columns)
        return tokens.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file's stream of tokens."""
        size, found = self.length * self.batch_rows, []
        for number in range(start // size, -(-(start + count) // size)):
            ids = self._batch(number).column(0).flatten().to_numpy()
            found.append(ids[max(0, start - number * size) : start + count - number * size])
        return np.concatenate(found) if len(found) != 1 else found[0]


def write_token_files(
    documents: DataFrame, definition: str, end_id: int, length: int = 2048
) -> DataFrame:
    """Encode every text and write the ids in ascending ``doc_id`` order.

    Returns a row per data file, in order of ``part``. Null texts are empty; null
    ids come first; rows that share an id are ordered by their text's hash.
    Each id takes 16 bits, or 32 if the vocabulary or ``end_id`` goes beyond 65,535.
    """
    largest = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    dtype = "<u2" if largest < 1 << 16 else "<u4"
    folder = new_folder(documents.sparkSession, "tokens")
    order = ["doc_id", "tie"]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        # A repeated task writes files of its own; only one task's row is kept.
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.arrow"
        end = array("I", [end_id]).tobytes()
        data, index, total, n_documents = None, None, 0, 0
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in portions(texts):
                if data is None:
                    data = SequenceWriter(path, length, dtype)
                    sink = create_file(f"{path}.documents")
                    index = pa.ipc.new_file(sink, DOCUMENTS)
                encoded = encoder(definition).encode([text or "" for text in texts[a:b]])
                counts = np.array([len(tokens) // 4 + 1 for tokens in encoded])
                data.add(np.frombuffer(end.join([*encoded, b""]), "<u4"))
                starts = total + np.cumsum(counts) - counts
                columns = [pa.array(ids[a:b], pa.int64()), pa.array(starts), pa.array(counts)]
                index.write_batch(pa.RecordBatch.from_arrays(columns, schema=DOCUMENTS))
                total, n_documents = total + int(counts.sum()), n_documents + b - a
        if data is not None:
            data.close()
            index.close()
            sink.close()
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([part], pa.int32()),
                    "path": [path],
                    "n_documents": [n_documents],
                    "n_tokens": [total],
                }
            )

    rows = documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    return stored(ordered.mapInArrow(write, FILES), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """A row per document, from the files alone: place in the corpus, length, CRC-32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                data, index = SequenceFile(path), pa.ipc.open_file(open_file(f"{path}.documents"))
                for number in range(index.num_record_batches):
                    found = index.get_batch(number)
                    spans = zip(found["start"].to_pylist(), found["n_tokens"].to_pylist())
                    crcs = [zlib.crc32(data.tokens(*span).astype("<u4")) for span in spans]
                    yield pa.RecordBatch.from_arrays(
                        [
                            found["doc_id"],
                            pa.array(found["start"].to_numpy() + before),
                            found["n_tokens"],
                            pa.array(crcs, pa.int64()),
                        ],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    # One small row per file: their running total needs no distribution.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    placed = files.select("path", before.alias("before"))
    spread = placed.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")

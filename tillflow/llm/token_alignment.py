"""Align the tokens of two tokenizers and score how well they correspond.

Two tokens of a text are linked if they end at the same byte.

1. Documents are read in blocks. For each pair of linked tokens, a block holds bitmaps of
   its documents, one for each binary digit of the pair's number of links in a document.
   A bitmap with few documents is kept as a list of their places.
2. A pair's documents are the union of its bitmaps. Its links are their sizes, each
   times its digit's value. Both add up over blocks.
3. Each block's bitmaps then return the pairs' counts to its documents.

Of two tokens that end together, one is an ending of the other. So the vocabularies bound
the number of pairs, however large the corpus is, and all counts fit into each task.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillflow.llm.encoding import CHUNK, SPACE
from tillflow.llm.hashed_words import slices
from tillflow.llm.storage import stored

BLOCK = 4096  # documents
DENSE = BLOCK // 16  # from this size on, a bitmap is shorter than a list of 16-bit places
ID_BITS = 24
SCORES = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
_NUMBERS = pa.list_(pa.int64())
BLOCKS = pa.schema(
    [
        *((name, _NUMBERS) for name in ("doc_id", "n_a", "n_b", "n_links")),
        ("groups_sha256", pa.list_(pa.string())),
        *((name, _NUMBERS) for name in ("keys", "sizes")),
        *((name, pa.binary()) for name in ("lists", "bitmaps")),
    ]
)
#: Pieces may join a carriage return to the sign before it, so a chunk goes on there.
_CHUNK = re.compile(rf"(?:{CHUNK.pattern})(?:\r[{SPACE}]*[^{SPACE}]*)*")


class Aligned(NamedTuple):
    """The tokens of a chunk: how many of each kind, groups as text, linked pairs."""

    n_a: int
    n_b: int
    groups: str
    pairs: bytes


class Aligner:
    """Aligns texts chunk by chunk and remembers the chunks it has seen.

    Both tokenizers end a token between chunks, so a text's tokens are those of its chunks.
    """

    def __init__(self, definition: str, model: bytes, most_chunks: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=model)
        # Visible Latin-1 characters stand for their own byte, those from U+0100 on for the others.
        visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [byte for byte in range(256) if byte not in visible]
        table = {256 + i: byte for i, byte in enumerate(others)}
        names = (self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size()))
        self.a_bytes = [name.translate(table).encode("latin-1", "replace") for name in names]
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[3:5], 16)])
            if self.b.is_byte(i)
            else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(len(self.b))
        ]
        self.most_chunks = most_chunks
        self.known: dict[str, Aligned | None] = {}

    def align(self, texts: list[str]) -> list[list[Aligned | None]]:
        """The chunks of each text; None for a chunk whose tokens don't spell it."""
        split = [_CHUNK.findall(" " + text) if text else [] for text in texts]
        if len(self.known) > self.most_chunks:
            self.known = {}
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        ids_a = self.a.encode_batch_fast(new, add_special_tokens=False)
        for chunk, one, two in zip(new, ids_a, self._pieces(new), strict=True):
            self.known[chunk] = self._aligned(chunk.encode(), one.ids, two)
        return [[*map(self.known.__getitem__, chunks)] for chunks in split]

    def _pieces(self, chunks: list[str]) -> list[list[int]]:
        """Ids of the second kind. The model puts a space before every text but an empty one."""
        spaced = [chunk[0] == " " for chunk in chunks]
        texts = [chunk[1:] if own else "\n" + chunk for chunk, own in zip(chunks, spaced)]
        found = self.b.encode(texts, num_threads=1)
        space = [self.b.piece_to_id("▁")]
        return [(ids or space) if own else ids[2:] for ids, own in zip(found, spaced)]

    def _aligned(self, chunk: bytes, one: list[int], two: list[int]) -> Aligned | None:
        a, b = [self.a_bytes[i] for i in one], [self.b_bytes[i] for i in two]
        if b"".join(a) != chunk or b"".join(b) != chunk:
            return None
        groups, pairs = [], array("q")
        i = j = m = end_a = end_b = 0
        for n, piece in enumerate(b, 1):
            end_b += len(piece)
            while end_a < end_b:
                end_a += len(a[m])
                m += 1
            if end_a == end_b:
                groups.append(f"{','.join(map(str, one[i:m]))}|{','.join(map(str, two[j:n]))}")
                pairs.append(one[m - 1] << ID_BITS | two[n - 1])
                i, j = m, n
        return Aligned(len(one), len(two), ";".join(groups), pairs.tobytes())


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner for each Python worker, kept between its tasks."""
    return Aligner(definition, model)


def to_bitmaps(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, bytes, bytes]:
    """A set of places for each of the sorted ``keys``: keys, sizes, lists, bitmaps."""
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    sizes = np.diff(first, append=len(keys))
    dense = sizes >= DENSE
    in_dense = np.repeat(dense, sizes)
    bits = np.zeros((dense.sum(), BLOCK), bool)
    bits[np.repeat(np.arange(len(bits)), sizes[dense]), places[in_dense]] = True
    return keys[first], sizes, places[~in_dense].astype("<u2").tobytes(), np.packbits(bits, axis=1).tobytes()


def from_bitmaps(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Every (key, place) of a block's sets."""
    keys, sizes = np.array(row["keys"], np.int64), np.array(row["sizes"], np.int64)
    dense = sizes >= DENSE
    bits = np.unpackbits(np.frombuffer(row["bitmaps"], np.uint8).reshape(-1, BLOCK // 8), axis=1)
    which, place = np.nonzero(bits)
    return (
        np.concatenate([np.repeat(keys[~dense], sizes[~dense]), keys[dense][which]]),
        np.concatenate([np.frombuffer(row["lists"], "<u2").astype(np.int64), place]),
    )


def _block(own: Aligner, ids: list[int | None], texts: list[str | None]) -> dict:
    """One row of ``align``."""
    found = own.align([text or "" for text in texts])
    found = [tuple(zip(*chunks)) if chunks and None not in chunks else ((), (), (), ()) for chunks in found]
    n_a, n_b, groups, links = zip(*found) if found else ((), (), (), ())
    groups, links = [";".join(x) for x in groups], [b"".join(x) for x in links]
    n_links = [len(pairs) // 8 for pairs in links]
    owner = np.repeat(np.arange(len(links)), n_links)
    entries = np.frombuffer(b"".join(links), np.int64) * BLOCK + owner
    entries, times = np.unique(entries, return_counts=True)
    digits = [np.flatnonzero(times >> k & 1) for k in range(int(times.max(initial=0)).bit_length())]
    having = entries[np.concatenate([np.zeros(0, np.int64), *digits])]
    digit = np.repeat(np.arange(len(digits)), [len(having) for having in digits])
    keys, sizes, lists, bitmaps = to_bitmaps(digit << 2 * ID_BITS | having // BLOCK, having % BLOCK)
    return {
        "doc_id": ids,
        "n_a": [*map(sum, n_a)],
        "n_b": [*map(sum, n_b)],
        "n_links": n_links,
        "groups_sha256": [hashlib.sha256(text.encode()).hexdigest() if text else "" for text in groups],
        "keys": keys,
        "sizes": sizes,
        "lists": lists,
        "bitmaps": bitmaps,
    }


def align(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Blocks of aligned documents (doc_id, text) with the bitmaps of their linked pairs.

    ``definition`` is the content of a byte-level tokenizers file, ``model`` that of a
    sentencepiece model that puts a space before each text; the other tokenizer gets the
    same space. Null and empty texts, and those that a tokenizer doesn't keep as they
    are, have no tokens.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(definition, model)
        for whole in batches:
            for part in slices(whole, "text", 4 << 20):
                for start in range(0, len(part), BLOCK):
                    ids, texts = (column.to_pylist() for column in part[start : start + BLOCK])
                    row = _block(own, ids, texts)
                    columns = [pa.array([row[field.name]], field.type) for field in BLOCKS]
                    yield pa.RecordBatch.from_arrays(columns, schema=BLOCKS)

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(blocks, from_arrow_schema(BLOCKS))


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each linked pair of token ids (a, b) its links and the documents that hold it.

    ``best`` tells whether no other token of the first kind has more links with ``b``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, places = from_bitmaps(row)
                pairs = keys & (1 << 2 * ID_BITS) - 1
                union = np.unique(pairs * BLOCK + places) // BLOCK
                held, n_documents = np.unique(union, return_counts=True)
                links = np.zeros(len(held), np.int64)
                np.add.at(links, np.searchsorted(held, pairs), 1 << (keys >> 2 * ID_BITS))
                columns = [pa.array(x) for x in (held, links, n_documents)]
                yield pa.RecordBatch.from_arrays(columns, ["pair", "links", "documents"])

    bitmaps = blocks.select("keys", "sizes", "lists", "bitmaps")
    each = bitmaps.mapInArrow(counted, "pair long, links long, documents long")
    total = each.groupBy("pair").agg(F.sum("links").alias("links"), F.sum("documents").alias("documents"))
    a, b = F.shiftright("pair", ID_BITS), F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    most = F.max("links").over(Window.partitionBy("b"))
    return total.select(a.alias("a"), b.alias("b"), "links", "documents").withColumn("best", F.col("links") == most)


def alignment_scores(documents: DataFrame, definition: str, model: bytes) -> DataFrame:
    """How well two tokenizers' tokens correspond in each document (doc_id, text).

    Returns for each row the tokens of both kinds (``n_a``, ``n_b``), the groups that
    common ends cut them into (``n_groups``), the linked pairs (``n_links``), how many of
    them have the most links that their second token has with any (``n_best``), the sum
    of their links in the corpus (``count_sum``), and a digest of the groups. All are 0,
    and the digest is empty, for a text without tokens. See ``align`` for the arguments.
    """
    blocks = stored(align(documents, definition, model), "aligned")
    # As many rows as the vocabularies allow, see above.
    pairs = pair_counts(blocks).toArrow()
    a, b, links, best = (pairs[name].to_numpy() for name in ("a", "b", "links", "best"))
    order = np.argsort(a << ID_BITS | b)
    known, links, best = (a << ID_BITS | b)[order], links[order], best[order].astype(np.int64)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, places = from_bitmaps(row)
                times, pair = 1 << (keys >> 2 * ID_BITS), np.searchsorted(known, keys & (1 << 2 * ID_BITS) - 1)
                sums = np.zeros((2, len(row["doc_id"])), np.int64)
                np.add.at(sums[0], places, best[pair] * times)
                np.add.at(sums[1], places, links[pair] * times)
                columns = [row[name] for name in ("doc_id", "n_a", "n_b", "n_links", "n_links")]
                columns = [pa.array(x, pa.int64()) for x in (*columns, *sums)]
                columns.append(pa.array(row["groups_sha256"], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, SCORES)

    return blocks.mapInArrow(scored, ", ".join(f"{name} long" for name in SCORES[:-1]) + f", {SCORES[-1]} string")

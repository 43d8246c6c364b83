"""Token ids of whole texts, from a tokenizers file."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache
from itertools import chain

from tokenizers import Tokenizer

# White space as Unicode defines it (the White_Space property).
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters up to a comma, a full stop, white space or the end: a token ends there too.
_LETTERS = rf"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f]+(?=[.,{SPACE}]|$)"
CHUNK = re.compile(f"[{SPACE}]*{_LETTERS}|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_WORD = re.compile(f"{_LETTERS}|[^{SPACE}]+")


class TextEncoder:
    """Encodes texts chunk by chunk and remembers chunks it has seen.

    A chunk is white space and the word after it, or the signs after a word. The
    pre-tokenizers of the supported vocabularies always end a token between
    chunks, so the ids of a text are those of its chunks, one after another. Words
    repeat, so few chunks reach the tokenizer. Vocabularies that drop white space
    get the words alone. Special tokens' strings in a text get those tokens' ids.
    """

    def __init__(self, definition: str, most_chunks: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.most_chunks = most_chunks
        self.known: dict[str, bytes] = {}
        spaced, plain = (self.tokenizer.encode(x, add_special_tokens=False) for x in (" a\n", "a"))
        self.split = (_WORD if spaced.ids == plain.ids else CHUNK).findall

    def encode(self, texts: list[str]) -> list[bytes]:
        """For each text its ids as little-endian unsigned 32-bit integers."""
        split = [self.split(text) for text in texts]
        if len(self.known) > self.most_chunks:
            self.known = {}
        new = list(set(chain.from_iterable(split)) - self.known.keys())
        for chunk, encoded in zip(
            new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True
        ):
            self.known[chunk] = array("I", encoded.ids).tobytes()
        return [b"".join(map(self.known.__getitem__, chunks)) for chunks in split]


@lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """One encoder for each Python worker, kept between its tasks."""
    return TextEncoder(definition)


def read_definition(path: str) -> str:
    """The tokenizer file's content, to be sent to executors with the task."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def portions(texts: list[str | None], most_chars: int = 2_000_000):
    """Ranges (start, stop) of ``texts`` of about ``most_chars`` each; one text at least."""
    start, chars = 0, 0
    for i, text in enumerate(texts):
        if chars and chars + len(text or "") > most_chars:
            yield start, i
            start, chars = i, 0
        chars += len(text or "")
    if start < len(texts):
        yield start, len(texts)

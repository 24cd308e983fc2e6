"""Tokenising whole texts with a public tokenizer file."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KNOWN_WORDS = 400_000


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stand for themselves, others follow from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return {b: chr(b) if b in printable else chr(next(others)) for b in range(256)}


class WordTokens(dict):
    """A memory of the token ids (little-endian, 32 bits each) of space-separated words.

    For byte-level tokenizers that ignore case, drop white space, and part
    letters from other characters: a text's ids are then those of its words in
    order. Words of letters alone go straight to the vocabulary's merges, and a
    full stop or comma after a letter is looked up by itself. Everything else,
    rarer white space included, is left to the whole tokenizer. The memory
    starts anew when it holds ``KNOWN_WORDS`` words.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.merges = self.tokenizer.model
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) > KNOWN_WORDS:
            self.clear()
        if word[-1:] in (".", ",") and word[-2:-1].isalpha():
            found = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and word.islower() and is_normalized("NFC", word):
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            found = array("I", [token.id for token in self.merges.tokenize(spelled)]).tobytes()
        else:
            found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = found
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null."""
        text = text or ""
        # Special tokens are case-sensitive, and a capital sigma's lower case depends on its place.
        if "<|" not in text and "\u03a3" not in text:
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def _words(tokenizer_file: str) -> WordTokens:
    """The one memory of words in this process; cutting and counting share it, since each would hold as much again."""
    return WordTokens(tokenizer_file)


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Rows doc_id, piece, start, length, ids (binary): each document's ids and ``end_id``, cut every ``capacity`` tokens.

    The tokenizer must drop white space; see ``WordTokens``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _words(tokenizer_file)
        end = end_id.to_bytes(4, "little")
        step = 4 * capacity
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [(doc_id, piece, start // 4, ids[start:start + step])
                        for doc_id, ids in zip(part.column("doc_id").to_pylist(),
                                               (tokens.encode(text) + end for text in part.column("text").to_pylist()),
                                               strict=True)
                        for piece, start in enumerate(range(0, len(ids), step))]
                doc_id, piece, start, ids = zip(*rows, strict=True)
                yield pa.record_batch({
                    "doc_id": pa.array(doc_id, pa.int64()), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start, pa.int64()), "length": pa.array([len(i) // 4 for i in ids], pa.int64()),
                    "ids": pa.array(ids, pa.binary())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def _count(texts: pa.Array, tokenizer_file: str) -> pa.Array:
    tokens = _words(tokenizer_file)
    return pa.array([len(tokens.encode(text.as_py())) // 4 for text in texts], pa.int64())


def token_count(text: Column, tokenizer_file: str) -> Column:
    """The number of tokens of each text, without an end token; 0 for null. See ``WordTokens`` for the tokenizers it takes."""
    def run(texts: pa.Array) -> pa.Array:
        return _count(texts, tokenizer_file)

    return F.arrow_udf(run, "long")(text)

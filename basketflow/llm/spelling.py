"""Grouping spelling variants: which words of a vocabulary differ by one character, and which form each most likely stands for.

Every possible edit of a word is looked up in a small Bloom filter of the words of
that length; only hits are shuffled, to a join with the vocabulary that removes
the false ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.arrays import mix, row_chunks, sorted_groups, text_buffer
from basketflow.llm.storage import stored

LONG = 64
LEAST_BLOCKS = 1 << 14
SEGMENT_BLOCKS = 1 << 17
PROBED_LETTERS = 50_000
COUNTED_BYTES = 8 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123), 0xC3])


def letter_runs(texts: pa.Array) -> pa.Array:
    """All runs of the letters A-Z, a-z and À-ÿ (U+00C0 to U+00FF) of a string column, with A-Z in lower case."""
    data, starts = text_buffer(texts)
    data = data[starts[0]:starts[-1]]
    letter = _LETTER[data]
    letter[1:] |= data[:-1] == 0xC3  # the lead byte of all letters from À to ÿ
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    edges = starts[:-1] - starts[0]
    edges = edges[edges < len(data)]
    begins[edges] = letter[edges]
    offsets = np.append(np.flatnonzero(begins[letter]), np.count_nonzero(letter)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[letter]])])


def word_counts(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """Rows (word, n): runs of letters in all texts with A-Z in lower case, from ``least_length`` characters and ``least_count`` places.

    Blocks of texts are counted where they are read, so a frequent word is shuffled once a block.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for first, end in row_chunks(text_buffer(texts)[1], COUNTED_BYTES):
                words = letter_runs(texts[first:end])
                counts = words.filter(pc.greater_equal(pc.utf8_length(words), least_length)).value_counts()
                yield pa.record_batch({"word": counts.field("values").cast(pa.string()), "n": counts.field("counts")})

    return (docs.select("text").mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def letter_values(codes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A random-looking number for each character at its place; a word's hash is the sum over its characters."""
    return mix((codes.astype(np.uint64) << np.uint64(32)) + places.astype(np.uint64) + np.uint64(1))


def _masks(hashes: np.ndarray) -> np.ndarray:
    """The four bits of a hash within its block of 64."""
    one = np.uint64(1)
    return (one << (hashes >> np.uint64(58))) | (one << ((hashes >> np.uint64(52)) & np.uint64(63))) | \
        (one << ((hashes >> np.uint64(46)) & np.uint64(63))) | (one << ((hashes >> np.uint64(40)) & np.uint64(63)))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and character codes (one row per word) of the words of each length."""
    texts = words.to_pylist()
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer("".join(texts[i] for i in at.tolist()).encode("utf-32-le"), np.uint32).reshape(len(at), length)


def _filter_entries(blocks: dict[int, int]):
    """Where each word goes in the filter of its length: segment, block of 64 bits and the bits to set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch.column("word")):
                shard = min(codes.shape[1], LONG)
                hashes = letter_values(codes, np.arange(codes.shape[1])).sum(1, dtype=np.uint64)
                block = (hashes & np.uint64(blocks[shard] - 1)).astype(np.int64)
                yield pa.record_batch({"shard": pa.array(np.full(len(codes), shard, np.int32)), "segment": pa.array(block // SEGMENT_BLOCKS),
                                       "block": pa.array(block % SEGMENT_BLOCKS), "mask": pa.array(_masks(hashes).view(np.int64))})
    return run


def _filter_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in sorted_groups(batches, ["shard", "segment"]):
        bits = np.zeros(SEGMENT_BLOCKS, np.int64)
        np.bitwise_or.at(bits, group.column("block").to_numpy(), group.column("mask").to_numpy())
        yield pa.record_batch({"shard": group.column("shard")[:1].combine_chunks(), "segment": group.column("segment")[:1].combine_chunks(),
                               "bits": pa.array([bits.tobytes()], pa.binary())})


def vocabulary_filters(vocabulary: DataFrame, most_blocks: int) -> dict[int, np.ndarray]:
    """One blocked Bloom filter per word length (``LONG`` and above share one), with about 32 bits a word up to ``most_blocks`` blocks of 64 bits."""
    sizes = vocabulary.groupBy(F.least(F.length("word"), F.lit(LONG)).alias("shard")).count().collect()
    blocks = {r["shard"]: min(most_blocks, max(LEAST_BLOCKS, 1 << (r["count"] // 2).bit_length())) for r in sizes}
    filters = {shard: np.zeros(max(n, SEGMENT_BLOCKS), np.uint64) for shard, n in blocks.items()}
    segments = (vocabulary.select("word").mapInArrow(_filter_entries(blocks), "shard int, segment long, block long, mask long")
                .repartition("shard", "segment").sortWithinPartitions("shard", "segment")
                .mapInArrow(_filter_segments, "shard int, segment long, bits binary"))
    for row in segments.collect():  # the filters themselves
        start = row["segment"] * SEGMENT_BLOCKS
        filters[row["shard"]][start:start + SEGMENT_BLOCKS] = np.frombuffer(row["bits"], np.uint64)
    return {shard: filters[shard][:n] for shard, n in blocks.items()}


def _held(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes that a filter holds."""
    block, bit = words[hashes & np.uint64(len(words) - 1)], hashes >> np.uint64(58)
    at = np.flatnonzero((block >> bit) & np.uint64(1))  # most are out after one bit
    masks = _masks(hashes[at])
    return at[(block[at] & masks) == masks]


def _edits(codes: np.ndarray, letters: np.ndarray, filters: dict[int, np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and character codes of edited words that the filters hold.

    Tries every deletion, and every replacement by a letter that stands further to
    the front in ``letters``: so each pair of near words is met once, and with
    frequent letters in front, few replacements are left to try.
    """
    count, length = codes.shape
    place = np.arange(length)
    values = letter_values(codes, place)
    shorter = filters.get(min(length - 1, LONG))
    if shorter is not None:
        rest = np.zeros((count, length), np.uint64)
        rest[:, :-1] = np.cumsum(letter_values(codes[:, 1:], place[:-1])[:, ::-1], 1, dtype=np.uint64)[:, ::-1]
        tried = np.ones((count, length), bool)
        tried[:, 1:] = codes[:, 1:] != codes[:, :-1]  # deleting either of two equal neighbours gives one word
        tried = np.flatnonzero(tried)
        row, at = np.divmod(tried[_held(shorter, (np.cumsum(values, 1, dtype=np.uint64) - values + rest).ravel()[tried])], length)
        yield row, codes[row][place != at[:, None]].reshape(len(row), length - 1)
    order = np.argsort(letters)
    rank = order[np.searchsorted(letters, codes.ravel(), sorter=order)]
    tried = np.repeat(np.arange(len(rank)), rank)
    number = np.arange(len(tried)) - np.repeat(np.cumsum(rank) - rank, rank)
    at = tried % length
    by_letter = letter_values(letters[:, None], place)
    hashes = values.sum(1, dtype=np.uint64)[tried // length] - values.ravel()[tried] + by_letter[number, at]
    held = _held(filters[min(length, LONG)], hashes)
    row = tried[held] // length
    changed = codes[row]
    changed[np.arange(len(row)), at[held]] = letters[number[held]]
    yield row, changed


def _probed(letters: np.ndarray, filters: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, near = [np.zeros(0, np.int64)], []
            for at, codes in _by_length(batch.column("word")):
                step = max(1, PROBED_LETTERS // codes.shape[1])
                for lo in range(0, len(at), step):
                    for row, edited in _edits(codes[lo:lo + step], letters, filters.value):
                        text, size = edited.astype(np.uint32).tobytes().decode("utf-32-le"), edited.shape[1]
                        rows.append(at[lo + row])
                        near += [text[i:i + size] for i in range(0, len(text), size)]
            word, n = batch.select(["word", "n"]).take(pa.array(np.concatenate(rows))).columns
            yield pa.record_batch({"word": word, "n": n, "near": pa.array(near, pa.string())})
    return run


def near_words(vocabulary: DataFrame, most_blocks: int = 1 << 22) -> DataFrame:
    """Rows (word, n, near, near_n), in both directions, for words that differ by one inserted, deleted or replaced character.

    ``vocabulary`` has distinct words of at least two characters with their counts n.
    """
    characters = vocabulary.select(F.explode(F.split("word", "")).alias("c")).filter("c != ''").groupBy("c").count().collect()  # an alphabet
    letters = np.array([ord(r["c"]) for r in sorted(characters, key=lambda r: (-r["count"], r["c"]))], np.uint32)
    filters = vocabulary.sparkSession.sparkContext.broadcast(vocabulary_filters(vocabulary, most_blocks))
    suspected = vocabulary.select("word", "n").mapInArrow(_probed(letters, filters), "word string, n long, near string")
    pairs = suspected.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    both = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(both).alias("p")).select("p.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """Rows (word, root) for rows (word, form) without cycles: the form at the end of each chain. Each step doubles the reach."""
    reached = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(reached.join(further, "root", "left"))
        reached = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next is not null").isEmpty():
            return reached


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, least_ratio: int = 2) -> DataFrame:
    """Every word of ``docs`` with the form that it is most likely a misspelling or variant of.

    Words are runs of Latin letters with A-Z in lower case, from ``least_length``
    characters and ``least_count`` places in all texts. Returns one row per word:
    word, form, root, n (places), n_near (words one character away) and form_n. The
    form is the most frequent near word (ties: the smaller in code-point order), if
    it is at least ``least_ratio`` (2 or more) times as frequent; root is the last
    form of that chain, the word itself if there is none.

    Reads ``text`` only. Null and empty texts have no words, repeated rows count
    again, very long texts and words are taken whole, and without words the result is empty.
    """
    vocabulary = stored(word_counts(docs, least_length, least_count))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    found = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    named = F.col("best.less") <= -least_ratio * F.col("n")
    words = stored(vocabulary.join(found, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(named, F.col("best.form")).alias("form"),
        F.when(named, -F.col("best.less")).alias("form_n")))
    roots = last_forms(words.filter("form is not null"))
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

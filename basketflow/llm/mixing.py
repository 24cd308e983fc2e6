"""Sampling documents so that sources, languages and topics reach target shares of the tokens."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.names import keeps_private_columns
from basketflow.llm.storage import stored
from basketflow.llm.tokens import token_count

OTHER = "other"
BROADCAST_CELLS = 1_000_000
# Topics by what a text holds; the first that matches counts. Only texts with one of the parts (in lower case) can match
# the pattern, and parts are found much faster than patterns; without parts, every text is searched.
TOPICS = [
    ("legal", ("licen", "copyright", "rights reserved"), r"(?i)\b(?:licen[sc]ed?|copyright|rights reserved)\b"),
    ("contact", ("@",), r"[\w.+-]@[\w-]+\.\w"),
    ("contact", (), r"\d[\d ()-]{8,}\d"),
]


def topic(text: Column) -> Column:
    """The first of ``TOPICS`` whose pattern the text matches, else "other"."""
    found = F.lit(OTHER)
    for name, parts, pattern in reversed(TOPICS):
        matches = text.rlike(pattern)
        if parts:
            matches = reduce(or_, (F.lower(text).contains(part) for part in parts)) & matches
        found = F.when(matches, name).otherwise(found)
    return found


def rake(tokens: np.ndarray, targets: list[np.ndarray], size: float, rounds: int = 1000,
         places: list[np.ndarray] | None = None) -> np.ndarray:
    """The tokens to take from each cell so that ``size`` tokens have the target shares along every axis.

    Iterative proportional fitting: scale each axis to its shares in turn until
    all hold, and never take more than a cell has. Shares of values without
    tokens go to the others in proportion. If a cell would be needed more than
    once, the nearest fit is returned. ``places`` tells for each axis where the
    cells stand on it, so that a list of cells need not fill a whole array.
    """
    places = list(np.indices(tokens.shape)) if places is None else places
    taken = tokens * (size / max(tokens.sum(), 1))
    for _ in range(rounds):
        before = taken
        for place, shares in zip(places, targets, strict=True):
            now = np.bincount(place.ravel(), taken.ravel(), len(shares))
            goal = np.where(now > 0, shares, 0)
            goal = size * goal / max(goal.sum(), 1e-300)
            factor = np.divide(goal, now, out=np.zeros(len(now)), where=now > 0)
            taken = np.minimum(taken * factor[place], tokens)
        if np.abs(taken - before).max(initial=0) <= 1e-9 * size:
            break
    return taken


def words_in(text: Column) -> Column:
    """The number of runs between white space."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def tempered_targets(docs: DataFrame, columns: list[str], power: float = 0.7, tokens: str | None = None) -> dict[str, DataFrame]:
    """Target shares that lie between today's and equal ones: each share to a power below 1, then scaled to sum to 1.

    Each column gets a table (value, share) of all its values; nulls have what
    is left. ``tokens`` names a column with each document's tokens; without it,
    words are counted.
    """
    rows = docs.select(*(F.col(c).cast("string").alias(c) if c in docs.columns else topic(F.coalesce("text", F.lit(""))).alias(c)
                         for c in columns), (F.col(tokens) if tokens else words_in(F.col("text"))).alias("n"))
    sums = stored(rows.groupingSets([[F.col(c)] for c in columns], *columns).agg(
        F.pow(F.sum("n"), F.lit(power)).alias("weight"), F.grouping_id().alias("set")))
    targets = {}
    for i, column in enumerate(columns):
        own = sums.filter(F.col("set") == (1 << len(columns)) - 1 - (1 << (len(columns) - 1 - i)))
        scale = own.agg(F.sum("weight")).first()[0] or 1.0
        targets[column] = own.filter(F.col(column).isNotNull()).select(F.col(column).alias("value"), (F.col("weight") / scale).alias("share"))
    return targets


@keeps_private_columns
def mix_to_targets(docs: DataFrame, targets: Mapping[str, Mapping[str, float] | DataFrame], sample_share: float = 0.6,
                   seed: int = 7, tokens: str | None = None) -> DataFrame:
    """Sample ``docs`` so that token shares follow ``targets``: for each column, the shares of named values.

    Shares come as a mapping or, for any number of values, as a table (value,
    share). Values that aren't named, nulls included, share what the named ones
    leave. Each document is kept with the probability of its combination of
    values, so that ``sample_share`` of all tokens is expected. A hash of doc_id
    and text decides, so runs agree and repeated rows stay or go together. Adds
    ``n_tokens`` (the column that ``tokens`` names, or else the words) and
    ``probability``, replacing such columns; an empty table stays empty. A
    column named ``topic`` that is missing is derived from the text.
    """
    kept = docs.columns
    rows = docs.withColumn("n_tokens", F.col(tokens) if tokens else words_in(F.col("text"))).drop("probability")
    if "topic" in targets and "topic" not in docs.columns:
        rows = rows.withColumn("topic", topic(F.coalesce("text", F.lit(""))))
    cells = rows.groupBy(*(F.col(c).cast("string").alias(f"value_{i}") for i, c in enumerate(targets))).agg(F.sum("n_tokens").alias("n"))
    left = []
    for i, shares in enumerate(targets.values()):
        if not isinstance(shares, DataFrame):
            shares = docs.sparkSession.createDataFrame([(v, float(s)) for v, s in shares.items()], "value string, share double")
        left.append(max(0.0, 1 - (shares.agg(F.sum("share")).first()[0] or 0.0)))
        cells = cells.join(shares.select(F.col("value").alias(f"value_{i}"), F.col("share").alias(f"share_{i}")), f"value_{i}", "left")
    chances = _chances(cells, left, sample_share)
    same = [F.col(c).cast("string").eqNullSafe(F.col(f"_value_{i}")) for i, c in enumerate(targets)]
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / float(1 << 52)
    out = (rows.join(chances, reduce(and_, same)).drop(*(f"_value_{i}" for i in range(len(same))))
           .filter(draw < F.col("probability")))
    return out.select(*dict.fromkeys([*(c for c in kept if c in out.columns), *out.columns]))


def _chances(cells: DataFrame, left: list[float], sample_share: float) -> DataFrame:
    """The probability of each combination of values that occurs; the driver holds one row for each of them."""
    found = cells.toArrow()
    held = found["n"].to_numpy().astype(float)
    places, targets = [], []
    for i, rest in enumerate(left):
        share = found[f"share_{i}"].to_numpy().astype(float)
        codes = found[f"value_{i}"].combine_chunks().dictionary_encode().indices.fill_null(0).to_numpy(zero_copy_only=False)
        place = np.where(np.isnan(share), 0, codes.astype(np.int64) + 1)  # unnamed values have the first place together
        goal = np.zeros(place.max(initial=0) + 1)
        goal[place] = share
        goal[0] = rest
        places.append(place)
        targets.append(goal)
    probability = rake(held, targets, sample_share * held.sum(), places=places) / np.maximum(held, 1)
    names = [f"_value_{i}" for i in range(len(left))]
    table = pa.table([*(found[n[1:]].cast(pa.string()) for n in names), pa.array(probability, pa.float64())], [*names, "probability"])
    chances = cells.sparkSession.createDataFrame(table, ", ".join([*(f"{n} string" for n in names), "probability double"]))
    return F.broadcast(chances) if len(held) <= BROADCAST_CELLS else chances


def temper_mixture(docs: DataFrame, columns: list[str], tokenizer_file: str) -> DataFrame:
    """Sample ``docs`` so that large values of each column weigh less, by the tokens that the tokenizer makes of each text.

    Texts are read once, for their tokens and topic. See ``tempered_targets`` and ``mix_to_targets``.
    """
    rows = docs.withColumn("n_tokens", token_count(F.col("text"), tokenizer_file))
    if "topic" in columns and "topic" not in docs.columns:
        rows = rows.withColumn("topic", topic(F.coalesce("text", F.lit(""))))
    rows = stored(rows)
    return mix_to_targets(rows, tempered_targets(rows, columns, tokens="n_tokens"), tokens="n_tokens")

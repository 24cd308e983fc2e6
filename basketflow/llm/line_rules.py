"""Rule-based quality filter: statistics of single texts, and lines that very many documents of a host repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.expressions import let, total, words
from basketflow.llm.names import keeps_private_columns
from basketflow.llm.storage import stored

_SHIFT = "shiftleft"


def _same_window(hashes: Column, mask: Column, one: Column, other: Column) -> Column:
    """True if two packed windows (hash bits above, position below) stand for the same words."""
    return F.coalesce((one.bitwiseAND(F.bitwise_not(mask)) == other.bitwiseAND(F.bitwise_not(mask)))
                      & (F.get(hashes, one.bitwiseAND(mask).cast("int")) == F.get(hashes, other.bitwiseAND(mask).cast("int"))),
                      F.lit(False))


def repeated_window_words(found: Column, width: int = 3) -> Column:
    """How many words stand in a window of ``width`` words that occurs at least twice in the list.

    Window hashes are sorted together with their positions, so equal windows
    become neighbours; no pairs are formed.
    """
    def starts(hashes: Column) -> Column:
        bits = F.ceil(F.log2(F.size(hashes) + 1)).cast("int")

        def repeated(mask: Column) -> Column:
            packed = F.sort_array(F.transform(hashes, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))
            return let(packed, lambda p: F.sort_array(F.transform(
                F.filter(p, lambda x, i: _same_window(hashes, mask, x, F.get(p, i - 1)) | _same_window(hashes, mask, x, F.get(p, i + 1))),
                lambda x: x.bitwiseAND(mask))))
        return let(F.call_function(_SHIFT, F.lit(1).cast("long"), bits) - 1, repeated)

    def covered(at: Column) -> Column:
        return total(F.transform(at, lambda x, i: F.least(F.lit(width).cast("long"), F.coalesce(F.get(at, i + 1) - x, F.lit(width).cast("long")))))

    def windows(w: Column) -> Column:
        joined = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + j) for j in range(1, width)]))
        return let(F.slice(joined, 1, F.greatest(F.size(w) - (width - 1), F.lit(0))), lambda h: let(starts(h), covered))

    return let(F.transform(found, lambda x: F.xxhash64(x)), windows)


def text_measures(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed of each whole text."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measures = let(words(text), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_window_words(w).alias("n_repeat_words")))
    return (docs.withColumn("_measured", measures)
            .withColumns({
                "n_words": F.col("_measured.n_words"),
                "word_chars": F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long"),
                "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
                "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
                "n_repeat_words": F.col("_measured.n_repeat_words")})
            .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
            .drop("_measured"))


def _plain(line: Column) -> Column:
    """A line in lower case with single blanks between its words."""
    return F.trim(F.regexp_replace(F.lower(line), r"[\x20\x09-\x0D]+", " "))


def line_key(line: Column) -> Column:
    """Hash of a line without case and without differences in blanks."""
    return F.xxhash64(_plain(line))


def common_lines(docs: DataFrame, least_documents: int, short_line: int, short_share: float) -> DataFrame:
    """Rows (_host, _of, _common, _gone): the keys of each text's common lines, and how many words they have together.

    ``docs`` has the columns text, _host and _of (a hash of the text). Documents with
    the same text count once, so copies of a good text don't make its lines common.
    """
    plain = F.filter(F.transform(F.split("text", "\n"), _plain), lambda x: x != "")
    found = F.transform(plain, lambda x: F.struct(
        F.xxhash64(x).alias("key"), (1 + F.length(x) - F.length(F.translate(x, " ", ""))).cast("long").alias("n_words")))
    texts = docs.filter(F.col("text").isNotNull())
    lines = stored(texts.select("_host", "_of", F.posexplode(found).alias("at", "line"))
                   .select("_host", "_of", "at", "line.key", "line.n_words").distinct()
                   .groupBy("_host", "_of", "key").agg(F.sum("n_words").alias("n_words"), F.max("n_words").alias("length")))
    often = lines.groupBy("_host", "key").agg(F.count("*").alias("n"), F.max("length").alias("length")).filter(F.col("n") > least_documents)
    hosts = texts.select("_host", "_of").distinct().groupBy("_host").agg(F.count("*").alias("texts"))
    common = stored(often.join(hosts, "_host").filter((F.col("length") >= short_line) | (F.col("n") > short_share * F.col("texts")))
                    .select("_host", "key"))
    return lines.join(common, ["_host", "key"]).groupBy("_host", "_of").agg(
        F.collect_list("key").alias("_common"), F.sum("n_words").alias("_gone"))


@keeps_private_columns
def apply_line_rules(docs: DataFrame, host: str = "source", least_documents: int = 10, short_line: int = 5, short_share: float = 0.05,
                     least_left: float = 0.3) -> DataFrame:
    """Measure each text, remove lines that are common on its host, and decide whether the document stays.

    Adds to ``docs`` (replacing columns of the same names) the columns of
    ``text_measures``, clean_text (without common lines), words_left and kept.
    A line is common if more than ``least_documents`` different texts of the host
    hold it, however many texts the host has. Lines of less than ``short_line``
    words meet by chance, so they must also stand in more than ``short_share`` of
    the host's texts.
    ``kept`` is false for texts that fail the base rules (under 50 words, or more
    than half of the words in repeated windows) and for depleted ones, which keep
    less than ``least_left`` of their words. Null texts have no words and fail.
    Rows without a host form a host of their own; repeated rows each get a row.
    """
    keyed = docs.withColumns({"_host": F.coalesce(F.col(host).cast("string"), F.lit("")), "_of": F.xxhash64("text")})
    left = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains(F.col("_common"), line_key(line)))
    rows = (text_measures(keyed).join(common_lines(keyed, least_documents, short_line, short_share), ["_host", "_of"], "left")
            .withColumn("clean_text", F.when(F.col("_common").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")))
            .withColumn("words_left", F.col("n_words") - F.coalesce("_gone", F.lit(0))))
    return (rows.withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= least_left * F.col("n_words")))
            .drop("_host", "_of", "_common", "_gone"))

"""Review-text rules: contractions, tokens, slang, lexicon hits, valence, weak labels and TF-IDF.

Rule sets of the lexicon are turned into literal maps and arrays inside
column expressions, so every rule runs as a narrow, code-generated
transformation on the executors with no shuffle and no Python UDF.  Their
size is checked before they are inlined.  The dictionary and the lemmas,
which can hold every word of a language, are joined instead.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.functions.frames import top_n

MAX_INLINE_TERMS = 50_000
JOINED_KINDS = ("dictionary", "lemma")

# Characters at a token's edges that are stripped: anything but letters and digits.
EDGE_JUNK = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
EDGE_PUNCT = r"^\p{P}+|\p{P}+$"


def _check(n: int, kind: str) -> None:
    if n > MAX_INLINE_TERMS:
        raise ValueError(f"lexicon kind {kind!r} has {n} terms; too many to inline")


def collect_lexicon(lexicon: DataFrame) -> list:
    """The lexicon's rules, read once, without the kinds that are joined; refuses rule sets too large to inline."""
    rows = lexicon.filter(~F.col("kind").isin(*JOINED_KINDS)).limit(MAX_INLINE_TERMS + 1).collect()
    _check(len(rows), "lexicon")
    return rows


def _rows(lexicon) -> list:
    return collect_lexicon(lexicon) if isinstance(lexicon, DataFrame) else lexicon


def lexicon_set(lexicon, kind: str) -> list[str]:
    """Distinct terms of one kind, sorted."""
    return sorted({r.term for r in _rows(lexicon) if r.kind == kind and r.term is not None})


def lexicon_map(lexicon, kind: str) -> dict[str, str]:
    """term -> replacement, the smallest replacement when a term repeats."""
    out: dict[str, str] = {}
    for r in _rows(lexicon):
        if r.kind == kind and r.term is not None and r.replacement is not None:
            out[r.term] = min(out.get(r.term, r.replacement), r.replacement)
    return out


def lexicon_weights(lexicon, kind: str) -> dict[str, float]:
    """term -> weight, the smallest weight when a term repeats."""
    out: dict[str, float] = {}
    for r in _rows(lexicon):
        if r.kind == kind and r.term is not None and r.weight is not None:
            out[r.term] = min(out.get(r.term, float(r.weight)), float(r.weight))
    return out


def map_literal(d: dict, value_type: str = "string") -> Column:
    if not d:
        return F.create_map().cast(f"map<string,{value_type}>")
    keys = sorted(d)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                             F.array(*[F.lit(d[k]) for k in keys]).cast(f"array<{value_type}>"))


def among(token: Column, terms: list[str]) -> Column:
    """Whether a token is one of ``terms``, which Spark looks up by their hash, however many they are."""
    return token.isin(terms)


def heads(terms) -> list[str]:
    """What a token must be for it and the next one, joined by a space, to be among ``terms``."""
    return sorted({term[:at] for term in terms for at, letter in enumerate(term) if letter == " "})


def looked_up(mapping: Column, keys, token: Column) -> Column:
    """The value of ``token``. Spark reads maps entry by entry, so tokens that aren't among ``keys`` are told by their hash first."""
    return F.when(among(token, sorted(keys)), F.try_element_at(mapping, token))


def expand_contractions(text: Column, rules: dict[str, str]) -> Column:
    """Straighten curly apostrophes, then apply rewrites longer patterns first, ties by pattern."""
    out = F.regexp_replace(text, "[‘’ʼ]", "'")
    for pattern in sorted(rules, key=lambda p: (-len(p), p)):
        out = F.replace(out, F.lit(pattern), F.lit(rules[pattern]))
    return out


def split_words(text: Column) -> Column:
    """Split on white space, dropping the empty strings that edges produce."""
    return F.filter(F.split(text, r"\s+"), lambda t: t != "")


def clean_tokens(text: Column, stop: list[str], negations: list[str]) -> Column:
    """Lower-case word tokens, edges stripped; no empty, digit-bearing, one-letter or stop tokens."""
    stops = [s for s in stop if s not in set(negations)]
    toks = F.transform(split_words(F.lower(text)), lambda t: F.regexp_replace(t, EDGE_JUNK, ""))
    return F.filter(toks, lambda t: (F.length(t) > 1) & ~t.rlike(r"\p{Nd}")
                    & ~among(t, stops))


def replace_tokens(tokens: Column, mapping: dict[str, str]) -> Column:
    m = map_literal(mapping)
    return F.transform(tokens, lambda t: F.coalesce(looked_up(m, mapping, t), t))


def lemmatise(docs: DataFrame, key: str, lexicon: DataFrame) -> DataFrame:
    """Tokens replaced by their lemma (the smallest, if the lexicon has several), in order, for each ``key``."""
    lemmas = (lexicon.filter((F.col("kind") == "lemma") & F.col("replacement").isNotNull())
              .groupBy(F.col("term").alias("_term")).agg(F.min("replacement").alias("_lemma")))
    words = docs.select(key, F.posexplode_outer("tokens").alias("_pos", "_term")).join(lemmas, "_term", "left")
    token = F.when(F.col("_pos").isNotNull(), F.struct("_pos", F.coalesce("_lemma", "_term").alias("_token")))
    return (words.groupBy(key).agg(F.sort_array(F.collect_list(token)).alias("_tokens"))
            .select(key, F.col("_tokens._token").alias("tokens")))


def keep_dictionary_words(docs: DataFrame, key: str, lexicon: DataFrame) -> DataFrame:
    """Tokens that are dictionary terms and no fillers, in order, for each ``key``; documents left empty go."""
    terms = lexicon.filter(F.col("kind") == "dictionary").select(F.col("term").alias("_term"))
    fillers = lexicon.filter(F.col("kind") == "filler").select(F.col("term").alias("_term"))
    words = docs.select(key, F.posexplode("tokens").alias("_pos", "_term"))
    kept = words.join(terms, "_term", "left_semi").join(fillers, "_term", "left_anti")
    return (kept.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("_pos", "_term"))).alias("_kept"))
            .select(key, F.col("_kept._term").alias("tokens")))


def _pair_pass(tokens: Column, mapping: dict[str, str]) -> Column:
    """Left-to-right, non-overlapping replacement of adjacent pairs found in ``mapping``.

    Only texts with a word that begins a pair are rewritten; the others stay as they are.
    """
    pairs = map_literal(mapping)
    n = F.size(tokens)
    init = F.struct(F.array().cast("array<string>").alias("out"), F.lit(False).alias("skip"))

    def step(acc, i):
        here = F.try_element_at(tokens, i + 1)
        nxt = F.when(i + 1 < n, F.try_element_at(tokens, i + 2))
        hit = F.try_element_at(pairs, F.concat_ws(" ", here, nxt))
        matched = nxt.isNotNull() & hit.isNotNull()
        return (F.when(acc["skip"], F.struct(acc["out"].alias("out"), F.lit(False).alias("skip")))
                .when(matched, F.struct(F.array_append(acc["out"], hit).alias("out"), F.lit(True).alias("skip")))
                .otherwise(F.struct(F.array_append(acc["out"], here).alias("out"), F.lit(False).alias("skip"))))

    folded = F.aggregate(F.sequence(F.lit(0), n - 1), init, step, lambda acc: acc["out"])
    return F.when((n > 0) & F.exists(tokens, lambda t: among(t, heads(mapping))), folded).otherwise(F.coalesce(tokens, F.array().cast("array<string>")))


def correct_slang(df: DataFrame, text_col: str, slang: dict[str, str], out_col: str = "text") -> DataFrame:
    """Lower-case, split, replace slang words then slang pairs, strip edge punctuation, drop digits.

    Each stage is its own projection so that the pair pass, which reads the
    token array many times per element, reads a materialised column.
    """
    singles = {k: v for k, v in slang.items() if " " not in k}
    doubles = {k: v for k, v in slang.items() if len(k.split(" ")) == 2}
    staged = (df.withColumn("_slang_t", split_words(F.regexp_replace(F.lower(F.col(text_col)), "[,.\\-]", " ")))
              .withColumn("_slang_t", replace_tokens(F.col("_slang_t"), singles))
              .withColumn("_slang_t", _pair_pass(F.col("_slang_t"), doubles)))
    toks = F.transform(F.col("_slang_t"), lambda t: F.regexp_replace(t, EDGE_PUNCT, ""))
    toks = F.filter(toks, lambda t: (t != "") & ~t.rlike(r"\p{Nd}"))
    return staged.withColumn(out_col, F.array_join(toks, " ")).drop("_slang_t")


def count_hits(tokens: Column, terms: list[str]) -> Column:
    """Occurrences of one-word terms plus overlapping adjacent pairs equal to two-word terms."""
    ones = sorted({t for t in terms if " " not in t})
    twos = sorted({t for t in terms if len(t.split(" ")) == 2})
    uni = F.size(F.filter(tokens, lambda t: among(t, ones)))
    n = F.size(tokens)
    starts = F.when(n > 1, F.sequence(F.lit(1), n - 1))
    bi = F.coalesce(F.size(F.filter(starts, lambda i: among(F.try_element_at(tokens, i), heads(twos)) & among(
        F.concat_ws(" ", F.try_element_at(tokens, i), F.try_element_at(tokens, i + 1)), twos))), F.lit(0))
    return (uni + bi).cast("int")


# Rule-based valence (Hutto and Gilbert 2014): constants of the published method.
NEGATION_SCALAR = -0.74
BOOST_DAMPING = [1.0, 0.95, 0.9]
COMPOUND_ALPHA = 15.0


def valence(df: DataFrame, tokens_col: str, valences: dict[str, float], boosters: dict[str, float],
            negations: list[str]) -> DataFrame:
    """Add compound, pos, neg and neu from valence words with booster and negation look-back."""
    vmap = map_literal(valences, "double")
    bmap = map_literal(boosters, "double")
    tokens = F.col(tokens_col)
    n = F.size(tokens)

    def tok(i):
        return F.when((i >= 1) & (i <= n), F.try_element_at(tokens, F.greatest(i, F.lit(1))))

    def bigram_val(i):
        return F.when(among(tok(i), heads(valences)), F.try_element_at(vmap, F.concat_ws(" ", tok(i), tok(i + 1))))

    def base(i):  # i is 1-based
        pair = F.when(tok(i + 1).isNotNull(), bigram_val(i))
        covered = F.when(tok(i - 1).isNotNull() & tok(i).isNotNull(), bigram_val(i - 1)).isNotNull()
        return F.when(pair.isNotNull(), pair).when(covered, F.lit(0.0)) \
            .otherwise(F.coalesce(looked_up(vmap, valences, tok(i)), F.lit(0.0)))

    def adjust(i, b):
        boost = F.lit(0.0)
        for back, damp in zip((1, 2, 3), BOOST_DAMPING):
            boost = boost + F.coalesce(F.try_element_at(bmap, tok(i - back)), F.lit(0.0)) * damp
        negated = F.lit(False)
        for back in (1, 2, 3):
            negated = negated | F.coalesce(among(tok(i - back), negations), F.lit(False))
        v = b + boost * F.signum(b)
        # Most words have no valence; what stands before them isn't looked at.
        return F.when(b == 0, F.lit(0.0)).when(negated, v * NEGATION_SCALAR).otherwise(v)

    empty = F.array().cast("array<double>")
    staged = (df.withColumn("_vb", F.when(n > 0, F.transform(F.sequence(F.lit(1), n), base)).otherwise(empty))
              .withColumn("_vals", F.when(n > 0, F.transform(
                  F.sequence(F.lit(1), n), lambda i: adjust(i, F.try_element_at(F.col("_vb"), i)))).otherwise(empty))
              .withColumn("_s", F.aggregate("_vals", F.lit(0.0), lambda a, x: a + x))
              .withColumn("_pos", F.aggregate("_vals", F.lit(0.0), lambda a, x: a + F.when(x > 0, x + 1).otherwise(0.0)))
              .withColumn("_neg", F.abs(F.aggregate("_vals", F.lit(0.0),
                                                    lambda a, x: a + F.when(x < 0, x - 1).otherwise(0.0))))
              .withColumn("_neu", F.size(F.filter("_vals", lambda x: x == 0)).cast("double"))
              .withColumn("_total", F.col("_pos") + F.col("_neg") + F.col("_neu")))
    s_ = F.col("_s")

    def share(x):
        return F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(F.round(F.col(x) / F.col("_total"), 3))

    return (staged.withColumn("compound", F.when(s_ == 0, F.lit(0.0)).otherwise(s_ / F.sqrt(s_ * s_ + COMPOUND_ALPHA)))
            .withColumn("pos", share("_pos")).withColumn("neg", share("_neg")).withColumn("neu", share("_neu"))
            .drop("_vb", "_vals", "_s", "_pos", "_neg", "_neu", "_total"))


def word_runs(text: Column) -> Column:
    """Lower-cased runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}_]{2,})"), 1)


def _gram_at(tokens: Column, k: int):
    return lambda i: F.array_join(F.slice(tokens, i, k), " ")


def ngrams(tokens: Column, lo: int, hi: int) -> Column:
    """All n-grams for n in [lo, hi], joined by a space."""
    n = F.size(tokens)
    empty = F.array().cast("array<string>")
    parts = [F.when(n >= k, F.transform(F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1))), _gram_at(tokens, k)))
             .otherwise(empty) for k in range(lo, hi + 1)]
    return F.flatten(F.array(*parts))


def strip_to_words(text: Column) -> Column:
    """Keep letters, digits, underscore, space and comma; collapse spaces; trim."""
    kept = F.regexp_replace(text, r"[^\p{L}\p{Nd}_ ,]", "")
    return F.trim(F.regexp_replace(kept, " +", " "))


def with_terms(docs: DataFrame, stop: list[str], lo: int = 1, hi: int = 5, out: str = "_terms") -> DataFrame:
    """Adds every text's terms of ``lo`` to ``hi`` words, stop words left out, as often as they occur."""
    toks = docs.withColumn("_tok", F.filter(word_runs(F.col("text")), lambda t: ~among(t, stop)))
    return toks.withColumn(out, ngrams(F.col("_tok"), lo, hi)).drop("_tok")


def tfidf_fit(docs: DataFrame, key: str, stop: list[str], lo: int = 1, hi: int = 5, min_df: int = 3,
              max_df: float = 0.7, max_features: int = 1000) -> DataFrame:
    """Vocabulary of at most ``max_features`` terms with idf = ln((1 + n) / (1 + df)) + 1.

    ``docs`` has one row per ``key``, so terms are added up over texts at once
    and never grouped by text.
    """
    n_docs = docs.select(key).distinct().count()
    terms = with_terms(docs.select("text"), stop, lo, hi).withColumn("_once", F.array_distinct("_terms"))

    def counted(found: str, df: int, tf: int) -> Column:
        return F.transform(found, lambda t: F.struct(t.alias("term"), F.lit(df).alias("df"), F.lit(tf).alias("tf")))

    # Most texts repeat no term, so that one row tells both counts.
    rows = F.when(F.size("_once") == F.size("_terms"), counted("_once", 1, 1)).otherwise(F.concat(counted("_once", 1, 0), counted("_terms", 0, 1)))
    per_term = (terms.select(F.inline_outer(rows)).filter(F.col("term").isNotNull())
                .groupBy("term").agg(F.sum("df").alias("df"), F.sum("tf").alias("_total")))
    kept = per_term.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
    vocab = kept.orderBy(F.col("_total").desc(), F.col("term")).limit(max_features)
    return vocab.select("term", "df", (F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("df"))) + 1).alias("idf"),
                        F.lit(n_docs).alias("n_docs"))


def term_counts(docs: DataFrame, key: str, stop: list[str], lo: int = 1, hi: int = 5, only: DataFrame | None = None) -> DataFrame:
    """How often each text has each term, of all terms or of those in ``only`` (term and more columns, small enough to broadcast)."""
    # Before a plain explode Spark drops empty arrays, for which it would make all terms once more.
    found = (with_terms(docs.select(key, "text"), stop, lo, hi).select(key, F.explode_outer("_terms").alias("term"))
             .filter(F.col("term").isNotNull()))
    if only is None:
        return found.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))
    return found.join(F.broadcast(only), "term").groupBy(key, *only.columns).agg(F.count(F.lit(1)).alias("tf"))


def tfidf_transform(docs: DataFrame, key: str, vocab: DataFrame, stop: list[str], lo: int = 1,
                    hi: int = 5) -> DataFrame:
    """L2-normalised tf x idf per (doc, term) over a frozen vocabulary; unseen terms are ignored.

    The vocabulary is bounded by ``max_features``, so it is broadcast, and
    terms outside it are dropped before anything is shuffled.
    """
    w = term_counts(docs, key, stop, lo, hi, vocab.select("term", "idf")).withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(key)))
    return w.withColumn("weight", F.col("_w") / norm).select(key, "term", "weight").filter(F.col("weight") > 0)


def tfidf_vectors(docs: DataFrame, vocab: DataFrame, stop: list[str], lo: int = 1, hi: int = 5, out: str = "tfidf") -> DataFrame:
    """Adds the weights of ``tfidf_transform`` as one sparse vector per row, in the order of terms.

    A text has few of the vocabulary's terms, so sparse vectors are a small part of dense ones.
    """
    # No text has the empty term, which stands in for an empty vocabulary.
    terms = [(r.term, r.idf) for r in vocab.select("term", "idf").orderBy("term").collect()] or [("", 0.0)]
    longest = max(lo, min(hi, max(t.count(" ") + 1 for t, _ in terms)))  # no longer term can be found
    known = F.filter("_terms", lambda t: among(t, [term for term, _ in terms]))
    counted = with_terms(docs, stop, lo, longest).withColumn("_terms", F.coalesce(known, F.array().cast("array<string>")))
    for stage in (CountVectorizerModel.from_vocabulary([t for t, _ in terms], inputCol="_terms", outputCol="_tf"),
                  ElementwiseProduct(scalingVec=Vectors.dense([idf for _, idf in terms]), inputCol="_tf", outputCol="_weighted"),
                  Normalizer(p=2.0, inputCol="_weighted", outputCol=out)):
        counted = stage.transform(counted)
    return counted.drop("_terms", "_tf", "_weighted")


def rising_terms(reviews: DataFrame, stop: list[str], month: str, top: int = 20, hi: int = 3) -> DataFrame:
    """Per app the terms of 1 to ``hi`` words whose share of reviews rose most in ``month``, against the twelve months before.

    ``reviews`` has the columns app, month (as yyyy-MM) and text. A review counts a
    term once. A period without reviews has the share 0.
    """
    start = F.date_format(F.add_months(F.lit(f"{month}-01").cast("date"), -12), "yyyy-MM")
    rows = reviews.filter((F.col("month") >= start) & (F.col("month") <= month)).withColumn("_now", F.col("month") == month)
    counts = [F.count_if("_now").alias("reviews_now"), F.count_if(~F.col("_now")).alias("reviews_before")]
    kept = F.filter(word_runs(F.col("text")), lambda t: ~among(t, stop))
    terms = (rows.withColumn("_tok", kept).select("app", "_now", F.explode(F.array_distinct(ngrams(F.col("_tok"), 1, hi))).alias("term"))
             .groupBy("app", "term").agg(*counts))
    totals = rows.groupBy(F.col("app").alias("_app")).agg(counts[0].alias("_all_now"), counts[1].alias("_all_before"))

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    rise = F.round(share("reviews_now", "_all_now") - share("reviews_before", "_all_before"), 9)
    risen = terms.join(totals, F.col("app").eqNullSafe(F.col("_app"))).withColumn("rise", rise).filter(F.col("rise") > 0)
    return (top_n(risen, ["app"], [F.col("rise").desc(), F.col("term")], top)
            .select("app", "rank", "term", "reviews_now", "reviews_before", "rise"))

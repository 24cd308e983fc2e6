"""Small made-up documents with the odd cases that every operator must take."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, copy string, score string"


def made_up_documents(spark, count=60, seed=5):
    """Random words, copies, near copies, repeats, and null, empty and very long texts; some columns clash with names used inside."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 6))) for _ in range(300)]
    shared = " ".join(rng.choices(vocabulary, k=60))
    texts = [None, "", " \n\t ", "one", "Two words", "ab " * 400, "\n".join(rng.choices(vocabulary, k=9000))]
    while len(texts) < count:
        words = rng.choices(vocabulary, k=rng.randint(20, 200))
        text = " ".join(words)
        texts.append(text)
        if rng.random() < 0.3:
            words[len(words) // 2] = "changed"
            texts += [text, " ".join(words), f"{text}\n{shared}. MIT License", f"{shared}\n{text}"]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None]), 0, "x", "y", "z") for i, t in enumerate(texts)]
    rows += [rows[9], rows[9], (None, texts[8], None, None, None, None, None, None), (3, "another text under a used id", "en", "a", 0, "", "", "")]
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

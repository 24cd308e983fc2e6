"""Columns with names that operators use themselves, and short lines of large hosts, on made-up documents."""

import pytest

from basketflow.llm.jaccard_join import drop_near_copies
from basketflow.llm.line_rules import apply_line_rules
from basketflow.llm.mixing import mix_to_targets
from basketflow.llm.repeats import remove_repeats

TAKEN = ["_common", "_host", "_measured", "_of", "_gone", "_copy", "_doc_key", "_repeats", "_value_0"]


@pytest.mark.parametrize("operator, options", [(apply_line_rules, {"host": "_host"}), (remove_repeats, {}), (drop_near_copies, {}),
                                               (mix_to_targets, {"targets": {"_host": {"h": 1.0}}, "sample_share": 1.0})])
def test_columns_of_the_caller_stay(spark, operator, options):
    docs = [(i, " ".join(f"w{i}x{j}" for j in range(60)), *("h" if c == "_host" else f"{c}{i}" for c in TAKEN)) for i in range(5)]
    schema = ", ".join(["doc_id long", "text string", *(f"{c} string" for c in TAKEN)])
    found = operator(spark.createDataFrame(docs, schema), **options).select("doc_id", *TAKEN).collect()
    assert sorted(map(tuple, found)) == [(d[0], *d[2:]) for d in docs]


def test_short_lines_go_only_where_a_host_repeats_them_often(spark):
    own = [" ".join(f"w{d}x{i}" for i in range(55)) for d in range(400)]
    rows = [(d, (f"Read more\n{text}" if d < 15 else f"Share this\n{text}" if d < 45 else text), "h") for d, text in enumerate(own)]
    found = {r["doc_id"]: r["clean_text"] for r in apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(found[d] == f"Read more\n{own[d]}" for d in range(15))
    assert all(found[d] == own[d] for d in range(15, 400))

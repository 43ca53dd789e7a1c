"""Test helpers for building small synthetic corpora."""

import random
import re

import pyarrow as pa

VOCABULARY = [
    f"{a}{b}{c}"
    for a in ("ka", "lo", "mi", "né", "su", "tra")
    for b in range(30)
    for c in "bdfgklmnp"
]


def random_text(seed, n_words=120):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


def replace_random_words(text, n_edits, seed):
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def table(spark, rows, conflicting_columns=(), **types):
    """Create a three-partition DataFrame with an extra string column for each name in ``conflicting_columns``."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in conflicting_columns
    }
    return spark.createDataFrame(pa.table(columns | extra_columns)).repartition(3)


def documents(spark, rows, conflicting_columns=()):
    return table(
        spark, list(rows), conflicting_columns, doc_id=pa.int64(), text=pa.string()
    )


def split_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def connected_components(ids, edges):
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df):
    return bool(re.search("Python|Pandas|Arrow", get_executed_plan(df)))


def is_single_pass_filter(df):
    return (
        "Join" not in get_executed_plan(df)
        and get_executed_plan(df).count("text_figures(") == 1
    )

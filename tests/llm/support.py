"""Synthetic corpus generators and brute-force reference implementations for operator tests."""

import random
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

# Names that the operators use internally for temporary columns.
CONFLICTING_COLUMNS = (
    "row variant key data size count score spans offset token hash place first".split()
)


def make_df(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns to expose name collisions."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def classes_by_brute_force(items: dict, is_match) -> dict:
    """Map each id to its degree and the minimum id in its connected component."""
    edges = [(a, b) for a, b in combinations(items, 2) if is_match(items[a], items[b])]
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = components_by_brute_force(edges)
    return {id_: (degrees[id_], component_ids.get(id_, id_)) for id_ in items}


def components_by_brute_force(edges) -> dict:
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, {a}) | components.get(b, {b})
            components |= dict.fromkeys(merged, merged)
    return {id_: min(members) for id_, members in components.items()}


def uses_python_udf(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("EvalPython", "InArrow", "InPandas"))

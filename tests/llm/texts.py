"""Helpers for building small test corpora. All words and documents are synthetic."""

import random

from tests.building import make_df

DOCS_SCHEMA = "doc_id BIGINT, text STRING"


def documents(spark, rows):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` pairs or auto-numbered texts."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return make_df(spark, DOCS_SCHEMA, rows).repartition(3)


def words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abdeiklmnoprstuéñ", k=rng.randint(2, 8)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words):
    return " ".join(words(seed, n_words))


def replace_words(text, seed, n_replacements):
    """Return ``text`` with ``n_replacements`` randomly chosen words replaced."""
    tokens = text.split(" ")
    indices = random.Random(seed).sample(range(len(tokens)), n_replacements)
    for index, word in zip(indices, words(f"new {seed}", n_replacements)):
        tokens[index] = word
    return " ".join(tokens)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's internal columns, plus a dotted name."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "odd.name"))
    )

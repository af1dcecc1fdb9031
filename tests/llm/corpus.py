"""Small test corpora. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa

from ridgeway.llm.tables import DOCUMENTS
from ridgeway.runtime.scratch import write_snapshot

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "na", "so", "ke", "ri"],
    "bb": ["sch", "ung", "ber", "zü", "eit", "pfa", "ön", "ach"],
    "cc": ["да", "ло", "ре", "ми", "ту", "ко", "ны", "за"],
}


def generate_text(n_words, seed, lang="aa"):
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


# (doc_id, text): null, blank and non-alphabetic text, Unicode scripts and whitespace, very long text, ties, duplicate rows.
EDGE_CASE_TEXTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\r\x0b\x0c"),
    (9004, "12 345 !!! |"),
    (9005, "Ünïcode İ ΣΑΣ 😀  no break\x1cstays\x00whole"),
    (9006, generate_text(60_000, "long")),
    (9007, "x" * 70_000),
    (9008, "One"),
    (9009, "one"),
    (9010, "The same row twice"),
    (9010, "The same row twice"),
    (None, "A text without an id"),
    (-(2**63), "The least id"),
]


def stored(spark, rows, schema):
    """Write rows to a multi-file snapshot and return it as a DataFrame."""
    return write_snapshot(spark.createDataFrame(rows, schema).coalesce(3)).rows


def documents(spark, rows):
    """Build a documents DataFrame, padding missing trailing columns with nulls."""
    return stored(
        spark,
        [(*row, *[None] * (len(DOCUMENTS.columns) - len(row))) for row in rows],
        DOCUMENTS.schema,
    )


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' output and intermediate columns. Each holds its own name."""
    names = """row given key hash rank block bits digest fingerprint root score kept size copies rate count label weight
        content payload original n_words n_tokens cluster shard restored _salt a.b""".split()
    return df.selectExpr("*", *(f"'{name}' AS `{name}`" for name in names))


def run_sql(sql, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(
                name, table if isinstance(table, pa.Table) else table.toArrow()
            )
        return connection.sql(sql).to_arrow_table()


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()

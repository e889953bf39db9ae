"""Small synthetic corpora and brute-force reference helpers for testing the operators."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from musterbook.llm.common.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ka lo mi ren sta ve pu or né dri za hul ten bo sha qui".split()


def generate_text(seed, num_words):
    """Generate synthetic text, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text, seed, num_edits=1):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng.random(), 1) + "x"
    return " ".join(words)


def table(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    return create_literal_df(spark, list(rows), schema).repartition(partitions)


def read_stored_rows(data_dir, table_name, *columns):
    rows = pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()
    return [tuple(row[column] for column in columns) for row in rows]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes, edges):
    """Map each node to the minimum node in its connected component, using depth-first search."""
    neighbours = {node: [] for node in nodes}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    roots = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = start
                stack += neighbours[node]
    return roots


def get_executed_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()

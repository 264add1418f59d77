"""Helpers for building small corpus tables. All texts, hosts and vectors are synthetic test data."""

import random
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bankgauge.llm.queries import SQL_FOLDER
from bankgauge.specifications import load_specifications
from tests.compare import run_sql

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}

# Each synthetic language shares most of its syllables with the other language in its family.
SYLLABLES = {
    "en": "er en in st an th ing ly".split(),
    "de": "er en in st an sch ung ü".split(),
    "fr": "la de que ra mi eau é oi".split(),
    "es": "la de que ra mi ción ñ os".split(),
}


def table(name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build the named corpus table from rows. Missing trailing values are null."""
    schema = StructType.fromDDL(SCHEMAS[name])
    records = [dict(zip(schema.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, schema=to_arrow_schema(schema))
    return SparkSession.active().createDataFrame(arrow_table, schema)


def make_table_with_ids(name: str, values: Iterable) -> DataFrame:
    """Build a table with sequential ids from 0 and ``values`` in its second column."""
    return table(name, enumerate(values))


def prose(seed: object, num_words: int = 60, lang: str = "en") -> str:
    rng = random.Random(f"{seed} {lang}")
    syllable_counts = [rng.randint(2, 5) for _ in range(num_words)]
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def apply_random_edits(text: str, num_edits: int, seed: object) -> str:
    """Apply up to ``num_edits`` random word substitutions, deletions or insertions."""
    rng = random.Random(str(seed))
    words = text.split()
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"new{seed}-{i}"] * rng.randint(0, 1)
    return " ".join(words)


def column(df: DataFrame, name: str) -> list:
    """Collect a column's values, ordered by the first column."""
    rows = df.select(df.columns[0], name).collect()
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def brute_force_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[tuple]:
    """Return sorted (id, degree, lowest id in its connected component) by comparing all pairs."""
    nodes = range(len(ids))
    neighbours = [
        [other for other in nodes if other != node and has_edge(node, other)]
        for node in nodes
    ]
    labels, prev_labels = list(ids), None
    while labels != prev_labels:
        prev_labels = labels
        labels = [
            min(prev_labels[i] for i in (node, *neighbours[node])) for node in nodes
        ]
    return sorted(zip(ids, map(len, neighbours), labels))


def folder(path: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def run_specification(data_dir: Path | str, name: str) -> pa.Table:
    return run_sql(data_dir, load_specifications(SQL_FOLDER)[name])

"""Helpers for building small handwritten or random test corpora. All texts are synthetic."""

import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from meterhouse.functions.frames import create_local_dataframe
from meterhouse.llm import definitions

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "  padded   words\twith\r\nodd\x0bspace  ",
    "no\u00a0break\u2003em\x1cseparator\x85next",
    "ÀÉÎ İstanbul \u212aelvin ǅ ß 漢字かな 🙂🙂 e\u0301",
    "nul\x00byte and \ufffd mark",
    "x" * 5_000,
]

# Column names that the operators use internally, plus two that need quoting in SQL.
CLASHING_COLUMNS = """
    version document digest start spans cut clauses score count n_words n_tokens hash tokens
    template words file row held_out toxic component_id is_first host path rule verdict a.b `c`
""".split()


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (id, text) pairs, with extra columns that must not affect results."""
    docs = create_local_dataframe(spark, rows, "doc_id long, text string")
    return with_clashing_columns(docs).repartition(num_partitions)


def with_clashing_columns(df):
    return df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def collect_multiset(df, *columns):
    """Collect rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def random_words(rng, length, vocabulary=5_000):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def apply_random_edits(rng, words, num_edits):
    """Return a copy with random words deleted or replaced by one or two random words."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = random_words(rng, rng.choice([0, 1, 1, 2]))
    return words


def run_reference_sql(name, input_dir, held_out=None):
    """Run a reference SQL query. ``held_out`` assigns ``folds`` from the CRC-32 of each id."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(
                str(Path(input_dir) / f"{table}.parquet")
            ).create_view(table)
        if held_out:
            ids = [
                row[0]
                for row in connection.sql("SELECT doc_id FROM documents").fetchall()
            ]
            flags = [held_out(zlib.crc32(str(doc_id).encode())) for doc_id in ids]
            connection.register("folds", pa.table({"doc_id": ids, "held_out": flags}))
        result = connection.sql(definitions.statement(name))
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]

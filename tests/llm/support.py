"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerloom.sources.tables import literal_table

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

SYLLABLES = {
    "aa": "ka ri to mu na shi ko ya".split(),
    "bb": "sch ung ber lich ein ach keit ö".split(),
    "cc": "да ни ко ст ра ве ль мо".split(),
}


def generate_text(seed, num_words, language="aa"):
    """Generate deterministic text from synthetic words, with punctuation and line breaks."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ". ", ".\n"]
    tokens = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(tokens).rstrip(" ,.\n") + "."


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two words",
    "two WORDS",
    "12345 !!! ___",
    "  spaces   around\tand\n\nbetween  ",
    "no\xa0break\u2003space\x1cand\x85controls\x00too",
    "İstanbul ΣΟΦΟΣ Straße ﬁ e\u0301 \u0301alone 😀👩\u200d👩\u200d👧 漢字かな",
    "marks ▁of▁ <s> </s> <unk> <0x41> <|endoftext|> a<|startoftext|>b it's 'S",
    "same line\nsame line\n\n\nsame line\r\n \n ",
    "a" * 3_000,
    generate_text(0, 120_000),
]


def documents(spark, texts):
    """Build a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return literal_table(spark, list(enumerate(texts)), "doc_id bigint, text string")


def make_edge_case_rows():
    """Return a row for each edge-case text, plus a duplicate row and a row with a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, EDGE_CASE_TEXTS[4]),
        (None, "a text without any id"),
    ]


def make_edge_case_documents(spark, *conflicting_columns):
    """Build a DataFrame from `make_edge_case_rows`, adding `extra` and columns that test for name collisions."""
    extra_columns = ["extra", "computed", "row", "dotted.name", *conflicting_columns]
    docs_df = literal_table(spark, make_edge_case_rows(), "doc_id bigint, text string")
    return docs_df.select("*", *(F.lit("mine").alias(name) for name in extra_columns))


def make_labelled_tables(spark, examples):
    """Split (text, label) pairs into a documents DataFrame and a labels DataFrame."""
    labels_df = literal_table(
        spark,
        [(i, label) for i, (_, label) in enumerate(examples)],
        "doc_id bigint, label int",
    )
    return documents(spark, [text for text, _ in examples]), labels_df


def read_column_by_id(data_dir, table, column):
    """Read one column of a Parquet table into a dict keyed by `doc_id`."""
    arrow_table = pq.read_table(Path(data_dir) / f"{table}.parquet")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


def write_table(data_dir, name, columns):
    """Write a Parquet table to `data_dir` and return the directory path."""
    pq.write_table(pa.table(columns), Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

"""Helpers for building small test corpora. All words, hosts and pages are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from fraudsieve.sources.tables import create_local_table

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    key digest kept size count copies doc node bucket block score host path rule payload ids start origin target
    n_words component_id _lane _hot a.b
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "It's 12,5% — they'll   say\n\n\nÉcole\u00a0naïve \u2003 x\x1c\x85 y\x00z",
    "中文字符 😀👩‍👩‍👧 русский текст <|endoftext|> 'S 'll'd  ",
    "a line\r\na line\r\n\n \na line\n",
]


def generate_words(seed, length):
    """Generate random words specific to the seed, with enough stop words to resemble natural text."""
    rng = random.Random(seed)
    return [
        "the" if n % 7 == 3 else "".join(rng.choices("abcdefghijklmnop", k=6))
        for n in range(length)
    ]


def join_passages(*passages):
    return " ".join(word for passage in passages for word in passage)


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit(f"my {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(spark, rows):
    """Build a multi-partition DataFrame from (doc_id, text) or (doc_id, text, source) rows.

    Extra columns are added to expose name collisions with the operators' internal columns.
    """
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        create_local_table(
            spark, rows_with_source, "doc_id long, text string, source string"
        ).coalesce(3)
    )


def pages(spark, rows):
    """Build a multi-partition DataFrame from (page_id, url, html) rows, with extra conflicting columns."""
    return with_conflicting_columns(
        create_local_table(
            spark, rows, "page_id long, url string, html string"
        ).coalesce(3)
    )


def to_row_multiset(df, *columns):
    """Collect the selected columns as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))

"""Helpers for building small test corpora. All text here is synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

# Column names that operators use internally or in their output.
CONFLICTING_COLUMNS = "row key digest word words bits kept score found first count row_no fingerprint spans label rank at".split()


def generate_text(
    seed, n_words, syllables="ka lo mi ren tu sha vé or an ist ßu".split()
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return rows covering null and duplicate IDs, duplicate rows, and null, empty, blank, non-Latin, repetitive and very long text."""
    duplicate_text = generate_text("twice", 80)
    shared_text = generate_text("shared", 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (None, None),
        (None, generate_text("no id", 60)),
        (None, shared_text),
        (40, shared_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (6, generate_text("one of six", 50)),
        (6, generate_text("other of six", 50)),
        (-7, "one"),
        (2**63 - 1, "Two WORDS"),
        (8, "two\n\nwords"),
        (9, "日本語 текст 😀 İ K\u00a0x\u2003y \x00 \x1c\x85 end"),
        (10, "a" * 5_000),
        (11, "ab " * 700),
        (12, "1234 ... !!!"),
        (13, generate_text("long", 60_000)),
    ]


def make_df(spark, rows, names=("doc_id", "text")):
    """Build a multi-partition DataFrame with an ID column, string columns, and extra columns to test name collisions."""
    types = [pa.int64(), *[pa.string()] * (len(names) - 1)]
    table = pa.table(
        [
            pa.array([row[i] for row in rows], data_type)
            for i, data_type in enumerate(types)
        ],
        list(names),
    )
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def read_sample_rows(sample_dir, table_name="documents", names=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{sample_dir}/{table_name}.parquet", columns=list(names))
            .to_pydict()
            .values()
        )
    )


def write_tables(spark, folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return spark, str(folder)


def count_row_occurrences(df, *columns):
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def min_non_null_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def encode_utf8(text):
    return (text or "").encode()

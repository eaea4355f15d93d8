import hashlib
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql.functions import col, when

from logsilt.llm import exact_dedup, plans
from logsilt.llm.exact_dedup import drop_exact_duplicates, exact_duplicate_groups
from tests.llm.corpus import (
    make_df,
    min_non_null_id,
    make_edge_case_rows,
    count_row_occurrences,
)


def digest(text):
    return hashlib.sha256(
        re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()
    ).hexdigest()


def brute_force_dedup(rows):
    groups, result = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[digest(text)].append(doc_id)
    for sha, ids in groups.items():
        canonical_index = ids.index(min_non_null_id(ids))
        result.update(
            (doc_id, ids[canonical_index], len(ids), i == canonical_index, sha)
            for i, doc_id in enumerate(ids)
        )
    return result


def corpus():
    whitespace_variants = [
        "a b",
        "a  b",
        "a\tb",
        "a \r\n b",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
    ]
    group_rows = [
        (100 * size + n, f"group of {size}")
        for size in range(1, 9)
        for n in range(size)
    ]
    return [
        *make_edge_case_rows(),
        *enumerate(whitespace_variants, 50),
        *group_rows,
        *((n, "hot") for n in range(1_000, 1_500)),
    ]


@pytest.mark.parametrize("filter_words", [exact_dedup.FILTER_WORDS, 3])
def test_groups_match_brute_force_regardless_of_bloom_filter_saturation(
    spark, filter_words
):
    assert count_row_occurrences(
        exact_duplicate_groups(make_df(spark, corpus()), filter_words)
    ) == brute_force_dedup(corpus())


def test_sample_groups_match_reference_sql(spark, sample_dir):
    expected = duckdb.read_parquet(f"{sample_dir}/documents.parquet").query(
        "documents", plans.EXACT_DUPLICATES_SQL
    )
    result_df = plans.exact_copies(spark, sample_dir)
    assert (result_df.columns, count_row_occurrences(result_df)) == (
        expected.columns,
        Counter(expected.fetchall()),
    )


def test_keeps_one_complete_row_per_duplicate_group(spark):
    docs_df = make_df(spark, corpus())
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = Counter(
        (doc_id, sha)
        for doc_id, _, _, is_canonical, sha in brute_force_dedup(corpus())
        if is_canonical
    )
    assert (
        Counter((row.doc_id, digest(row.text)) for row in deduped_df.collect())
        == expected
    )


def test_bloom_filter_has_few_false_positives(spark):
    text = when(col("id") < 300, col("id") % 100).otherwise(col("id")).cast("string")
    digests_df = (
        spark.range(20_000)
        .select(text.alias("text"))
        .select(exact_dedup._text_digest().alias("digest"))
    )
    _, candidates_df = exact_dedup._split_duplicate_candidates(
        digests_df,
        exact_dedup._build_duplicate_bloom_filter(digests_df, 20_000, 4_096),
        4_096,
    )
    assert 300 <= candidates_df.count() < 700


def test_handles_empty_input(spark):
    assert (
        exact_duplicate_groups(make_df(spark, [])).count()
        == drop_exact_duplicates(make_df(spark, [])).count()
        == 0
    )

import re
from collections import Counter

import pytest

from logsilt.llm import plans
from logsilt.llm.decontamination import (
    BLOCK_BYTES,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    count_row_occurrences,
    encode_utf8,
)

ITEM_COLUMNS = ("item_id", "text")


def words(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", encode_utf8(text).lower())


def shingles(tokens, width):
    return {tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)}


def brute_force_contamination(docs, items, threshold=0.8):
    widths = [min(5, len(words(text))) for _, text in items]
    shingled_items = [
        (item_id, width, shingles(words(text), width))
        for (item_id, text), width in zip(items, widths)
        if width
    ]
    matches = Counter()
    for doc_id, text in docs:
        doc_shingles = {width: shingles(words(text), width) for width in set(widths)}
        for item_id, width, item_shingles in shingled_items:
            if (overlap := len(item_shingles & doc_shingles[width])) / len(
                item_shingles
            ) >= threshold:
                matches[
                    doc_id,
                    item_id,
                    overlap,
                    len(item_shingles),
                    overlap / len(item_shingles),
                ] += 1
    return matches


def make_contaminated_corpus():
    """Build benchmark items of varying length and documents with exact, reformatted, truncated or split copies."""
    items = [
        (size, generate_text(f"item {size}", size))
        for size in (3, 4, 5, 6, 9, 14, 20, 21, 37, 64, 150, 900)
    ]
    docs = []
    for size, text in items:
        tokens, filler = text.split(), generate_text(size, 700)
        variants = [
            text,
            ",\n".join(tokens).replace("k", "K"),
            " ".join([*tokens[size // 2 :], filler, *tokens[: size // 2]]),
        ]
        variants += [
            " ".join(tokens[: 4 + int((size - 4) * fraction)])
            for fraction in (0.5, 0.75, 0.8, 0.85, 0.95)
        ]
        docs += [
            (1_000 * size + n, f"{filler} {variant} {filler[:99]}")
            for n, variant in enumerate(variants)
        ]
    edge_case_items = [
        (None, items[6][1]),
        items[5],
        (1, None),
        (2, ""),
        (7, "?!"),
        (8, "two words"),
        (10, "ab " * 30),
    ]
    return [
        *make_edge_case_rows(),
        *docs,
        docs[0],
        (None, docs[0][1]),
    ], items + edge_case_items


@pytest.mark.parametrize(
    ("threshold", "block_bytes"), [(0.8, BLOCK_BYTES), (0.5, 2_000), (1.0, BLOCK_BYTES)]
)
def test_contamination_matches_brute_force(spark, threshold, block_bytes):
    docs, items = make_contaminated_corpus()
    result_df = find_contamination(
        make_df(spark, docs),
        make_df(spark, items, ITEM_COLUMNS),
        threshold=threshold,
        block_bytes=block_bytes,
    )
    assert count_row_occurrences(result_df) == brute_force_contamination(
        docs, items, threshold
    )


def test_sample_contamination_matches_brute_force(spark, sample_dir):
    expected = brute_force_contamination(
        read_sample_rows(sample_dir),
        read_sample_rows(sample_dir, "benchmark", ITEM_COLUMNS),
    )
    assert (
        expected
        and count_row_occurrences(plans.benchmark_leaks(spark, sample_dir)) == expected
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(strained):
    item = generate_text("item", 30)
    clean_rows = [
        (1, generate_text(1, 50)),
        (None, generate_text(2, 50)),
        (2, None),
        (3, "same"),
        (3, "same"),
    ]
    docs_df = make_df(
        strained, [*clean_rows, (1, item), (None, f"x {item}"), (4, item), (4, item)]
    )
    clean_df = drop_contaminated(docs_df, make_df(strained, [(1, item)], ITEM_COLUMNS))
    assert clean_df.columns == docs_df.columns and count_row_occurrences(
        clean_df, "doc_id", "text"
    ) == Counter(clean_rows)


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        find_contamination(
            make_df(spark, []), make_df(spark, [(1, "a b c d e")], ITEM_COLUMNS)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            make_df(spark, make_edge_case_rows()), make_df(spark, [], ITEM_COLUMNS)
        ).count()
        == 0
    )
    assert (
        find_contamination(
            make_df(spark, make_edge_case_rows()),
            make_df(spark, [(1, None)], ITEM_COLUMNS),
        ).count()
        == 0
    )

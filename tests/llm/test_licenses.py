import re
from collections import Counter

import pytest

from logsilt.llm import plans
from logsilt.llm.license_templates import NOTICES, Template
from logsilt.llm.licenses import find_licenses
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    count_row_occurrences,
    encode_utf8,
    write_tables,
)

LICENSE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}
BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
NOTICE_TEXTS = {template.name: template.text for template in NOTICES}


def brute_force_license_matches(doc_id, text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", encode_utf8(text).lower())
    ngrams = (
        (i, b" ".join(words[i : i + n]))
        for n in (2, 3)
        for i in range(len(words) - n + 1)
    )
    matches = {
        i: LICENSE_PHRASES[ngram] for i, ngram in ngrams if ngram in LICENSE_PHRASES
    }
    labels = ",".join(sorted(set(matches.values())))
    return (
        doc_id,
        len(words),
        len(matches),
        min(matches, default=None),
        max(matches, default=None),
        labels,
    )


def find_license_spans(spark, texts, **options):
    return [
        row.spans
        for row in sorted(
            find_licenses(make_df(spark, list(enumerate(texts))), **options).collect()
        )
    ]


def test_phrases_match_brute_force(spark, sample_dir, tmp_path):
    edge_case_texts = [
        "CC-BY",
        "cc by cc by, cc\nBY cc",
        "all rights",
        "all x rights reserved",
        "ALL rights reservedé",
    ]
    edge_case_texts += ["x cc by", "All Rights Reserved"]
    rows = [
        *make_edge_case_rows(),
        *enumerate(edge_case_texts),
        *enumerate(edge_case_texts),
        *read_sample_rows(sample_dir),
    ]
    result_df = plans.license_findings(
        *write_tables(spark, tmp_path, documents=make_df(spark, rows))
    )
    assert count_row_occurrences(result_df, *BASE_COLUMNS) == Counter(
        brute_force_license_matches(*row) for row in rows
    )
    label_counts = count_row_occurrences(result_df, "base_labels", "labels", "score")
    assert all(
        set(base_labels.split(",")) - {""} <= set(labels.split(",")) and 0 <= score <= 1
        for base_labels, labels, score in label_counts
    )
    assert {"", "mit", "apache-2.0", "gpl,gpl-3.0", "cc-by,cc-by-nc-4.0"} <= {
        labels for _, labels, _ in label_counts
    }


def test_each_notice_matches_only_its_own_license(spark):
    for notice, spans in zip(
        NOTICES,
        find_license_spans(
            spark, [f"x y {n.text} z" for n in NOTICES], templates=NOTICES
        ),
    ):
        assert {span.label for span in spans} == {notice.label}
        assert (2, 1.0) in [
            (span.first_word, span.similarity)
            for span in spans
            if span.template == notice.name
        ]


def test_fuzzy_matching_tolerates_only_small_edits(spark):
    words = re.findall(r"\w+", NOTICE_TEXTS["mit-notice"])
    edited = [
        *words[:12],
        "two",
        "more",
        *words[12:25],
        *words[26:38],
        "other",
        *words[39:],
    ]
    fragmented = [*words[:25], generate_text(1, 40), *words[25:]]
    variants = [edited, words * 2, words[:30], fragmented, [*words[25:], *words[:25]]]
    edited_spans, repeated_spans, *unmatched = find_license_spans(
        spark, [" ".join(variant) for variant in variants]
    )
    assert edited_spans == [
        (0, len(edited) - 1, "mit-notice", "mit", (len(words) - 2) / len(edited))
    ]
    assert [span.first_word for span in repeated_spans] == [0, len(words)]
    assert unmatched == [[], [], []]


def test_handles_custom_templates_and_empty_input(spark):
    assert find_license_spans(
        spark, ["a Copyleft b"], templates=[Template("word", "left", "copyleft")]
    ) == [[(1, 1, "word", "left", 1.0)]]
    assert find_licenses(make_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="decisive"):
        find_licenses(
            make_df(spark, []),
            [Template("bad", "bad", "one two three four", "five six seven")],
        )

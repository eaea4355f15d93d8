import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from logsilt.llm import plans
from logsilt.llm.language_id import (
    LanguageModel,
    drop_unidentified,
    identify_languages,
    make_codewords,
)
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    count_row_occurrences,
    write_tables,
)

LABELLED_COLUMNS = ("doc_id", "text", "lang")


def make_synthetic_text(language, seed, n_words=40):
    """Generate text in a synthetic language. The languages share an alphabet and differ only in their syllables."""
    rng = random.Random(language)
    return generate_text(
        seed, n_words, ["".join(rng.choices("aeioubdklmnrst", k=2)) for _ in range(25)]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_synthetic_text(n % 12, n), f"l{n % 12}") for n in range(240)]
    majority_class_rows = [
        (1_000 + n, make_synthetic_text(0, -n), "l0") for n in range(500)
    ]
    return LanguageModel.train(
        make_df(
            spark,
            [
                *rows,
                *majority_class_rows,
                (1, "abc", None),
                (2, None, "x"),
                (3, "12", "y"),
            ],
            LABELLED_COLUMNS,
        )
    )


def test_classifies_twelve_languages_despite_class_imbalance(spark, model):
    predictions = identify_languages(
        make_df(
            spark, [(n, make_synthetic_text(n % 12, f"new {n}")) for n in range(240)]
        ),
        model,
    ).collect()
    assert len(model.languages) == 12
    assert (
        sum(
            row.lang_pred == f"l{row.doc_id % 12}" and not row.ambiguous
            for row in predictions
        )
        >= 238
    )


def test_drops_mixed_and_unknown_language_texts(spark, model):
    mixed_text = (
        f"{make_synthetic_text(3, 'a', 2_000)} {make_synthetic_text(4, 'b', 2_000)}"
    )
    docs_df = make_df(
        spark,
        [
            (1, make_synthetic_text(3, "pure")),
            (2, mixed_text),
            (3, "日本語のテキスト"),
            (4, None),
            (5, "123"),
        ],
    )
    identified_df = drop_unidentified(docs_df, model, min_score=0.4)
    assert identified_df.columns == docs_df.columns and [
        row.doc_id for row in identified_df.collect()
    ] == [1]


def test_classifies_every_edge_case_row_independently_of_partitioning(spark, model):
    docs_df = make_df(spark, make_edge_case_rows())
    predictions = docs_df.select(
        "text", model.classify(col("text")).alias("answer")
    ).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for text, prediction in predictions:
        assert (prediction.lang_pred == "und") == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= prediction.score <= 1
    assert count_row_occurrences(
        identify_languages(docs_df, model)
    ) == count_row_occurrences(identify_languages(docs_df.repartition(1), model))


def test_sample_held_out_accuracy(spark, sample_dir, tmp_path):
    rows = read_sample_rows(sample_dir, names=LABELLED_COLUMNS)
    true_labels = {
        doc_id: lang for doc_id, _, lang in rows if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }
    masked_rows = [
        (doc_id, text, "leaked" if doc_id in true_labels else lang)
        for doc_id, text, lang in rows
    ]
    result_df = plans.language_predictions(
        *write_tables(
            spark, tmp_path, documents=make_df(spark, masked_rows, LABELLED_COLUMNS)
        )
    )
    predicted = {
        row.doc_id: row.lang_pred for row in result_df.collect() if row.held_out
    }
    assert predicted.keys() == true_labels.keys() and "leaked" not in predicted.values()
    assert (
        np.mean([predicted[doc_id] == lang for doc_id, lang in true_labels.items()])
        > 0.98
    )


@pytest.mark.parametrize("n_languages", [4, 6, 7, 40, 200])
def test_decoding_corrects_bit_errors(n_languages):
    codewords = make_codewords(n_languages)
    outputs = codewords.astype(float)
    outputs[:, : max(codewords.shape[1] // 10, 1)] *= -1
    predicted, _ = LanguageModel(
        list(range(n_languages)), codewords, np.ones(codewords.shape), None
    ).decode(outputs)
    assert predicted.tolist() == list(range(n_languages))


def test_handles_single_language_and_empty_training_sets(spark):
    docs_df = make_df(
        spark, [(1, "some words", "en"), (2, None, None)], LABELLED_COLUMNS
    )
    monolingual_model = LanguageModel.train(docs_df)
    empty_model = LanguageModel.train(make_df(spark, [], LABELLED_COLUMNS))
    assert sorted(identify_languages(docs_df, monolingual_model).collect()) == [
        (1, "en", 1.0, False),
        (2, "und", 0.0, True),
    ]
    assert sorted(identify_languages(docs_df, empty_model).collect()) == [
        (1, "und", 0.0, True),
        (2, "und", 0.0, True),
    ]
    assert [
        row.doc_id for row in drop_unidentified(docs_df, empty_model).collect()
    ] == [1]
    assert identify_languages(make_df(spark, []), monolingual_model).count() == 0

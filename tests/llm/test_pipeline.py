from collections import Counter

import corpus_pipeline
from logsilt.llm import plans
from logsilt.llm.exact_dedup import drop_exact_duplicates
from tests.llm.corpus import (
    make_df,
    make_edge_case_rows,
    generate_text,
    count_row_occurrences,
    write_tables,
)

LABELLED_COLUMNS = ("doc_id", "text", "lang")


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    alternate_syllables = "zy qw xj pf gh".split()
    clean_rows = [
        (
            (n, generate_text(n, 3_000), "aa")
            if n % 2
            else (n, generate_text(n, 300, alternate_syllables), "bb")
        )
        for n in range(20)
    ]
    item = generate_text("item", 30)
    rows_to_drop = [
        (100, "1234 !!!", "aa"),
        (101, clean_rows[0][1].replace(" ", "\n "), "bb"),
        (102, clean_rows[1][1] + " more", "aa"),
        (103, f"{generate_text(103, 200)} {item}", None),
    ]
    tables = {
        "documents": make_df(spark, clean_rows + rows_to_drop, LABELLED_COLUMNS),
        "benchmark": make_df(spark, [(1, item)], ("item_id", "text")),
    }
    _, data_dir = write_tables(spark, tmp_path, **tables)
    docs_df = plans.read_corpus_table(spark, data_dir)
    for stage_number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=1):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        assert docs_df.columns == tables["documents"].columns
        assert count_row_occurrences(docs_df, *LABELLED_COLUMNS) == Counter(
            clean_rows + rows_to_drop[stage_number:]
        )
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == set(range(20))


def test_pipeline_handles_edge_case_rows_and_empty_tables(spark, tmp_path):
    empty_benchmark_df = make_df(spark, [], ("item_id", "text"))
    edge_case_df = make_df(
        spark, [(*row, None) for row in make_edge_case_rows()], LABELLED_COLUMNS
    )
    packed_df = corpus_pipeline.run(
        *write_tables(
            spark,
            tmp_path / "odd",
            documents=edge_case_df,
            benchmark=empty_benchmark_df,
        )
    )
    assert count_row_occurrences(packed_df.where("piece = 0"), "doc_id") == Counter(
        zip([None, 40, 5, 6, 6, -7, 8, 9, 10, 11, 13])
    )
    empty_run_args = write_tables(
        spark,
        tmp_path / "empty",
        documents=make_df(spark, [], LABELLED_COLUMNS),
        benchmark=empty_benchmark_df,
    )
    assert corpus_pipeline.run(*empty_run_args).count() == 0


def test_exact_deduplication_uses_broadcast_join_and_no_python_udfs(spark, capsys):
    drop_exact_duplicates(make_df(spark, make_edge_case_rows())).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and not any(
        name in plan for name in ("Python", "Arrow", "Pandas")
    )

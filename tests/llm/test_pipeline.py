"""End-to-end pipeline test on a synthetic corpus with injected bad records."""

import corpus_pipeline
from bankgauge.llm.frames import read_table, materialise
from tests.compare import assert_same_rows, values
from tests.llm.corpus import (
    SYLLABLES,
    apply_random_edits,
    folder,
    make_table_with_ids,
    prose,
    table,
)


def test_each_stage_removes_only_the_bad_records_it_targets(spark, tmp_path):
    languages = list(SYLLABLES)
    clean_rows = [
        (i, prose(i, 150, languages[i % 4]), languages[i % 4], f"source {i % 3}")
        for i in range(120)
    ]
    question = prose("question", 25)
    bad_rows = [
        (200, "12 34 !!", "en", "source 0"),
        (201, *clean_rows[5][1:]),
        (202, apply_random_edits(clean_rows[6][1], 2, 1), *clean_rows[6][2:]),
        (203, f"{prose('before')} {question} {prose('after')}", "en", "source 1"),
    ]
    data_dir = folder(
        tmp_path,
        documents=table("documents", clean_rows + bad_rows),
        benchmark=make_table_with_ids("benchmark", [question]),
    )

    docs = read_table(spark, data_dir, "documents")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise(stage(spark, docs, data_dir))
        ids_by_stage[name] = values(docs, "doc_id")
    assert ids_by_stage["language_id"] == [*range(120), 201, 202, 203]
    assert ids_by_stage["near_duplicates"] == [*range(120), 203]
    assert ids_by_stage["decontamination"] == list(range(120))
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert values(docs.groupBy("source").count(), "count") == [15, 30, 75]
    assert_same_rows(corpus_pipeline.run(spark, data_dir), docs)

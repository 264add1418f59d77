"""Tests for every operator and stage with empty tables, edge-case rows and column name collisions."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from bankgauge import llm
from bankgauge.llm.chat_threads import format_threads, link_replies
from bankgauge.llm.decontamination import find_leaks
from bankgauge.llm.embedding_dedup import link_similar_vectors
from bankgauge.llm.html_extraction import extract_main_text
from bankgauge.llm.jaccard_join import link_similar_texts
from bankgauge.llm.language_id import fit_language_model, identify_languages
from bankgauge.llm.mixing import assign_cyclic_weights, plan_mix
from bankgauge.llm.quality import fit_quality_model, score_quality
from bankgauge.llm.queries import URL_RULES
from bankgauge.llm.sharding import write_shards
from bankgauge.llm.url_filter import apply_url_rules, create_rule_table
from bankgauge.session import new_shared_path
from tests.llm.corpus import folder, make_table_with_ids, prose, table

LONG_TEXT = prose("long", 120_000)

# Synthetic rows: a duplicated typical row, a very long row, empty values, and nulls in every column.
EDGE_CASE_ROWS = {
    "documents": [
        *[(1, prose(1), "en", "a")] * 2,
        *[
            (2, LONG_TEXT, "en", "a"),
            (3, "", "", ""),
            (4, None, "fr", "b"),
            (None, prose(5)),
            (),
        ],
    ],
    "pages": [
        *[(1, "http://a.net/", "<p>text")] * 2,
        *[
            (2, f"http://a.net/{LONG_TEXT}", f"<p>{LONG_TEXT}"),
            (3, "", ""),
            (4, None, "<p>x"),
            (),
        ],
    ],
    "embeddings": [
        *[(1, [1.0, 2.0], 1)] * 2,
        *[(2, [1.0] * 5000, 1), (3, [], 1), (4, None, 1), (None, [1.0, 2.0], 1), ()],
    ],
    "conversations": [
        *[(1, 0, "user", "Hi")] * 2,
        (1, 1, "", f"> Hi\n{LONG_TEXT}"),
        (1, 1, "", ""),
        (),
    ],
}

# Operators that return one output row per input row, each with the name of its input table.
OPERATORS = {
    "urls": (
        "pages",
        lambda df: apply_url_rules(df, create_rule_table(df.sparkSession, URL_RULES)),
    ),
    "quality": (
        "documents",
        lambda df: score_quality(
            df, fit_quality_model(df, make_table_with_ids("labels", [1, 1, 0, 0]))
        ),
    ),
    "shards": (
        "documents",
        lambda df: write_shards(df, new_shared_path(df.sparkSession), 3),
    ),
    "mix": ("documents", lambda df: plan_mix(df, assign_cyclic_weights(df, [2, 1]))),
    "texts": ("documents", link_similar_texts),
    "html": ("pages", extract_main_text),
    "vectors": ("embeddings", link_similar_vectors),
    "languages": (
        "documents",
        lambda df: identify_languages(df, fit_language_model(df)),
    ),
    "leaks": (
        "documents",
        lambda df: find_leaks(df, make_table_with_ids("benchmark", [LONG_TEXT[-200:]])),
    ),
}
STAGES = dict(corpus_pipeline.STAGES)
MAX_CONCURRENT_JOBS = 6


def make_edge_case_table(table_name: str):
    """Build an edge-case table with an extra column for every column name the package uses."""
    df = table(table_name, EDGE_CASE_ROWS[table_name])
    source_code = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    extra_columns = set(
        re.findall(r'(?:alias|withColumn|col)\("(\w+)"', source_code)
    ) - set(df.columns)
    return df.withColumns(dict.fromkeys([*sorted(extra_columns), "a.b c"], lit("mine")))


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Yield a future per job. Jobs run concurrently because query planning dominates at this size."""
    data_dir = folder(
        tmp_path_factory.mktemp("odd"),
        benchmark=make_table_with_ids("benchmark", [prose(5)]),
    )
    jobs = {
        **OPERATORS,
        "chats": ("conversations", lambda df: format_threads(link_replies(df))),
        **{
            name: ("documents", lambda df, stage=stage: stage(spark, df, data_dir))
            for name, stage in STAGES.items()
        },
    }

    def run_job(job, df):
        return df, job(df).toArrow()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield {
            (name, kind): pool.submit(run_job, job, df)
            for name, (table_name, job) in jobs.items()
            for kind, df in (
                ("odd", make_edge_case_table(table_name)),
                ("empty", table(table_name, [])),
            )
        }


@pytest.mark.parametrize("name", [*OPERATORS, "chats", *STAGES])
def test_empty_input_returns_no_rows(results, name):
    assert results[name, "empty"].result()[1].num_rows == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_row_count_and_passthrough_columns(results, name):
    input_df, output = results[name, "odd"].result()
    empty_df, empty_output = results[name, "empty"].result()
    passthrough_columns = set(input_df.columns) - {
        *empty_df.columns,
        *empty_output.column_names,
    }
    assert output.num_rows == input_df.count()
    assert (
        output.select(empty_output.column_names).schema.types
        == empty_output.schema.types
    )
    assert len(output.column_names) == len(passthrough_columns) + len(
        empty_output.column_names
    )
    assert {
        value for column in passthrough_columns for value in output[column].to_pylist()
    } == {"mine"}


def test_very_long_message_is_not_truncated(results):
    _, output = results["chats", "odd"].result()
    assert sorted(output["n_messages"].to_pylist()) == [1, 3]
    assert any(LONG_TEXT in text for text in output["text"].to_pylist())


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [1, 1, 2, None]),
        ("near_duplicates", [1, 2, 3, 4, None, None]),
        ("decontamination", [1, 1, 2, 3, 4, None]),
        ("mixing", [1, 1, 2, *[None] * 6]),
        ("sharding", [1, 1, 2, 3, 4, None, None]),
    ],
)
def test_stage_keeps_expected_edge_case_rows(results, name, kept):
    input_df, output = results[name, "odd"].result()
    assert output.sort_by("doc_id")["doc_id"].to_pylist() == kept
    assert name == "sharding" or output.column_names == input_df.columns

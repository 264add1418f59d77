import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bankgauge import cli
from bankgauge.jobs import get_all_jobs, get_job_description
from tests.samples import append_input_files, statement

# Synthetic CSV exports in the format used by upstream sources.
EXPORTS = {
    "raw_prices": "Date,Bank,Ticker,Open,High,Low,Close,Volume,Daily_Return\n"
    "2024-01-02,Alder,ALD,10,11,9,10.5,100,0.01\n",
    "raw_financials": "Quarter,Date,Bank,Revenue_Bn,Operating_Cost_Bn,Net_Income_Bn,Cost_to_Income,"
    "NPA_Ratio_Pct,ROE_Pct,Capital_Ratio_Pct\n"
    "2024-Q4,2024-12-31,Alder,8,5,2.1,62.5,2,13,16\n",
    "raw_loans": "Bank,Loan_Type,Amount,Interest_Rate,Issue_Date,Tenor_Years,Status,Is_NPA,Region\n"
    "Alder,Mortgage,250000,4.5,2022-03-01,25,Current,0,UK\n",
}


@pytest.fixture
def command(capsys):
    def run(*args) -> str:
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run


def test_list_shows_job_descriptions(command):
    descriptions = dict(line.split(maxsplit=1) for line in command("list").splitlines())
    assert descriptions["rating_mix"] == "How many banks hold each overall rating."


def test_describe_shows_job_settings(command):
    assert "book_date = 2024-12-31" in command("describe", "status_roll_rates")


def test_job_docs_are_up_to_date():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    documented_jobs = dict(re.findall(r"^\| `(\w+)` \| (.+?) \|", docs, re.MULTILINE))
    assert documented_jobs == {
        name: get_job_description(job) for name, job in get_all_jobs().items()
    }


def test_csv_import_to_sql_query_end_to_end(command, tmp_path):
    input_dir = tmp_path / "input"
    output_dir = tmp_path / "output"
    for table, text in EXPORTS.items():
        (tmp_path / f"{table}.csv").write_text(text)
        command(
            "import",
            table,
            "--files",
            tmp_path / f"{table}.csv",
            "--into",
            input_dir,
            "--split",
        )
    inventory = command(
        "run",
        "--input",
        input_dir,
        "--output",
        output_dir,
        "--report-day",
        "2025-04-01",
    )
    assert (
        "kpi_loan_by_type" in inventory
        and (output_dir / "reports" / "20250401").is_dir()
    )
    query = (
        "SELECT year, overall_rating FROM bank_summary JOIN bank_scorecard USING (bank)"
    )
    assert "|2024|Strong|" in command("sql", query, "--output", output_dir).replace(
        " ", ""
    )


def test_job_accepts_settings_and_saves_result(command, messy_dir, tmp_path):
    output_dir = tmp_path / "largest"
    command(
        "job",
        "largest_exposures",
        "--input",
        messy_dir,
        "--set",
        "count=2",
        "--save",
        output_dir,
    )
    assert set(pq.read_table(output_dir)["exposure_rank"].to_pylist()) == {1, 2}


def test_merge_applies_batches_incrementally(command, tmp_path):
    def merge(batch_name: str, *flags: str) -> str:
        batch_dir = append_input_files(
            tmp_path / batch_name, raw_financials=[statement()]
        )
        args = (
            "--delivery",
            f"{batch_dir}/raw_financials.parquet",
            "--output",
            tmp_path / "out",
        )
        return command("merge", "statements", *args, *flags)

    assert "kept" in merge("january", "--first")
    assert "updated" in merge("february")

    assert command("superseded", "--output", tmp_path / "out") == ""
    merge("march", "--first")
    superseded = command("superseded", "--output", tmp_path / "out").split()
    assert [Path(path).name for path in superseded] == ["revision=1", "revision=2"] * 2


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["job", "no_such_job"], "There is no job"),
        (["job", "loan_kpis", "--set", "count=2"], "has no setting 'count'"),
        (["job", "status_roll_rates", "--set", "book_date=soon"], "book_date"),
        (["job", "loan_kpis", "--output", "somewhere"], "stores nothing"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    command, capsys, messy_dir, arguments, complaint
):
    with pytest.raises(SystemExit) as exc_info:
        command(*arguments, "--input", messy_dir)
    assert exc_info.value.code == 1 and complaint in capsys.readouterr().err


def test_missing_input_dir_exits_with_error_message(command, capsys, tmp_path):
    with pytest.raises(SystemExit):
        command("job", "loan_kpis", "--input", tmp_path / "nowhere")
    assert "Path does not exist" in capsys.readouterr().err

"""End-to-end CLI tests, from argument parsing to output tables."""

import json
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from wardline import crosscheck
from wardline.cli import main
from wardline.queries import discover_queries


@pytest.fixture
def run(odd_folder, store, capsys):
    """Run a command and return its stdout; W expands to the edge-case warehouse, O to the store."""
    placeholders = {
        "W": ["--warehouse", odd_folder],
        "O": ["--output", store.folder.path],
    }

    def run_command(line, *extra_args):
        main(
            [
                *(
                    arg
                    for token in line.split()
                    for arg in placeholders.get(token, [token])
                ),
                *extra_args,
            ]
        )
        return capsys.readouterr().out

    return run_command


def test_extract_applies_cli_options(run, store, odd_folder):
    stdout = run(
        "extract W O --start 2023-01-01 --end 2024-12-31T00:00 --criteria diagnosis"
        " --diagnosis-patterns ICD10GM:I% ICD10GM:J% ICD10GM:R%"
        " --tables temp_joindata temp_encounter_data"
        " --columns altersgruppe triage kerntemperatur verbleib"
    )
    assert "temp_encounter_data" in stdout
    stored_df = store.read("temp_encounter_data")
    assert_matches_sql(
        stored_df, crosscheck.statement("extract_configured"), odd_folder
    )
    assert "0 rows" in run("purge W O")


def test_purges_and_releases_csv_extract(run, store, tmp_path):
    run("extract W O --format csv --tables temp_encounter_data")
    assert "purged temp_encounter_data" in run("purge W O")
    (tmp_path / "key").write_text("a key made up for the test\n")
    path_args = [f"--extract={store.folder.path}", f"--output={tmp_path / 'release'}"]
    assert "temp_encounter_data" in run(
        "release", *path_args, f"--key-file={tmp_path / 'key'}"
    )


def test_sql_script_writes_tables(run, store):
    run(
        "sql W O --script",
        "CREATE TABLE sites AS SELECT location_cd FROM clinic.visit_dimension",
    )
    assert not store.read("sites").isEmpty()


def test_trains_scores_and_exports_model_from_query_file(run, store, tmp_path):
    query_path = tmp_path / "dataset.sql"
    query_path.write_text(
        "SELECT nval_num AS reading, nval_num > 10 AS high FROM observation_fact"
    )
    model_arg = f"--model={tmp_path / 'model'}"
    assert "test rows: 1.0" in run(
        "train W --label high --query", str(query_path), model_arg
    )
    run("score O --rows", json.dumps([{"reading": 0}, {"reading": 39.1}]), model_arg)
    assert_same_rows(store.read("scores").drop("probability"), [(0.0, 0), (39.1, 1)])
    run("export-model O --format csv", model_arg)
    assert list(Path(store.path("tree_nodes")).glob("*.csv"))


def test_default_fever_model_scores_warehouse(run, store, tmp_path):
    model_arg = f"--model={tmp_path / 'model'}"
    run("train W", model_arg)
    run("score W O", model_arg)
    scores = store.read("scores").dropna().collect()
    assert scores and all(
        row.prediction == (row.temperature_celsius >= 38) for row in scores
    )


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("export-facts W O --min-age 65", "cohort_facts"),
        ("backfill W O --start 2023-03-01 --until 2023-03-31", "encounters_by_month"),
        ("refresh W O --load 1 --before 2023-07-01", "current_encounters"),
        ("validate W O", "validated_facts"),
        ("stream cohort-entry W O", "cohort_entries"),
        ("run hourly_occupancy W O", "hourly_occupancy"),
    ],
)
def test_job_writes_output_table(run, store, line, table):
    run(line)
    assert not store.read(table).isEmpty()


def test_check_reports_every_column(run):
    stdout = run("check W")
    assert "encounter_ide" in stdout and stdout.count("visit_dimension") == 5


def test_sql_binds_date_parameters_and_prints_result(run):
    sql = "SELECT max(start_date) FROM visit_dimension WHERE start_date < :end"
    assert "2021-12-31 23:59:59.999999" in run("sql W --end 2022-01-01 --text", sql)


def test_lists_all_builtin_queries_with_descriptions(run):
    lines = run("list").splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


@pytest.mark.parametrize(
    "line",
    [
        "extract W O --columns shoe_size",
        "run nothing W",
        "stream fever-scores W O",
        "copy O x",
    ],
)
def test_invalid_arguments_exit_with_status_2(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)

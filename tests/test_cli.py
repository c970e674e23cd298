import os

import pytest

from quayside import cli
from quayside.registry import discover_jobs
from tests.support import assert_tables_equal, run_reference_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_tokens = capsys.readouterr().out.split()
    assert all(name in help_tokens for name in discover_jobs())


def test_prints_result(small_dir, capsys):
    cli.main(
        [
            "sql_over_view",
            small_dir,
            "--question",
            "SELECT max(Fare) AS top FROM features",
        ]
    )
    assert "|4  |" in capsys.readouterr().out


def test_saves_result_as_parquet(spark, small_dir, tmp_path):
    result_dir = str(tmp_path / "result")
    output_dir = str(tmp_path / "output")
    cli.main(
        [
            "csv_line_validation",
            small_dir,
            "--save",
            result_dir,
            "--output-dir",
            output_dir,
        ]
    )
    for path in (result_dir, f"{output_dir}/quarantined_lines"):
        assert_tables_equal(
            spark.read.parquet(path),
            run_reference_sql(small_dir, "csv_line_validation"),
        )


def test_ingested_csv_is_readable_by_downstream_jobs(tmp_path, capsys):
    # Synthetic passengers, in a file with a byte-order mark and CRLF line endings.
    lines = [
        "\ufeffPassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked",
        '1,0,3,"Alder, Mr. Tom",male,28,0,0,T1,5,,S',
        '2,1,3,"Dale, Miss. ""Eve""",female,,0,2,T4,10,,S',
    ]
    (tmp_path / "list.csv").write_bytes("\r\n".join(lines).encode())
    tables_dir = os.path.relpath(tmp_path / "tables")
    cli.main(
        [
            "csv_ingest",
            "--csv-files",
            str(tmp_path / "list.csv"),
            "--output-dir",
            tables_dir,
        ]
    )
    cli.main(["rate_by_class", tables_dir])
    assert "|3|2|0.5|" in capsys.readouterr().out.replace(" ", "")


def test_logs_csv_schema_mismatch(tmp_path, caplog):
    (tmp_path / "other.csv").write_text("id,price\n1,2.5\n")
    cli.main(["csv_ingest", "--csv-files", str(tmp_path / "other.csv")])
    assert "No line holds the fields passengerid,survived" in caplog.text


def test_job_rejects_unsupported_options(small_dir):
    with pytest.raises(SystemExit):
        cli.main(["rate_by_class", small_dir, "--state-dir", "anywhere"])

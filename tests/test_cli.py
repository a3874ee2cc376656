"""Test the CLI commands that build each layer and report on the stored tables."""

from tests.compare import assert_rows_equal
from tests.samples import SAMPLE_ANSWERS, make_sample_files, write_files
from ticketlake.cli import main


def test_builds_each_layer_and_exports_reports(spark, tmp_path, capsys):
    landing_dir = write_files(tmp_path / "landing", make_sample_files())
    tables_dir = str(tmp_path / "tables")
    assert main(["gold", "--tables", tables_dir], spark) == 1
    assert "no table has been written" in capsys.readouterr().err

    assert (
        main(["bronze", "--landing", landing_dir, "--tables", tables_dir], spark) == 0
    )
    assert main(["silver", "--tables", tables_dir], spark) == 0
    assert main(["gold", "--tables", tables_dir], spark) == 0
    assert "gold/top_spenders" in capsys.readouterr().out

    def export_and_read(name: str, *command: str):
        assert (
            main([*command, "--output", str(tmp_path / name), "--format", "orc"], spark)
            == 0
        )
        return spark.read.orc(str(tmp_path / name))

    assert_rows_equal(
        export_and_read("answers", "answers", "--tables", tables_dir), SAMPLE_ANSWERS
    )
    assert (
        export_and_read(
            "people", "table", "silver/people", "--tables", tables_dir
        ).count()
        == 5
    )
    assert_rows_equal(
        export_and_read(
            "once", "query", "top_spenders_deduplicated", "--data", tables_dir
        ),
        [(1, "p3", "Cy Lake", 240), (2, "p5", "Moss", 90), (3, "p1", "Ada Stone", 30)],
    )


def test_lists_queries_and_exits_nonzero_on_invalid_input(spark, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "officer_patrols" in capsys.readouterr().out
    assert main(["query", "nonsense", "--data", str(tmp_path)], spark) == 1
    assert (
        main(["query", "top_months", "--data", str(tmp_path), "--store", "x"], spark)
        == 1
    )
    assert (
        main(
            [
                "run",
                "--landing",
                str(tmp_path),
                "--tables",
                f"{tmp_path}/t",
                "--strict",
            ],
            spark,
        )
        == 1
    )


def test_run_command_prints_full_report(spark, tmp_path, capsys):
    landing_dir = write_files(tmp_path / "landing", make_sample_files())
    assert (
        main(
            ["run", "--landing", landing_dir, "--tables", str(tmp_path / "tables")],
            spark,
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert all(
        f"|{heading}" in stdout
        for heading in ("officers", "months", "spenders", "years", "Q1", "Q2", "Q3")
    )

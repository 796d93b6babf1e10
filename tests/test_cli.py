"""Tests for the command-line interface."""

from sheetmill import cli
from tests.support.builders import sheet_rows, write_inputs
from tests.support.spark import pick


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.find_jobs())


def test_options_match_job_parameters():
    options = cli.build_parser().parse_args(
        ["crawl_to_bronze", "in", "--stop-marker", "", "--months", "title"]
    )
    assert (
        options.data_dir,
        options.bronze_dir,
        options.stop_marker,
        options.months,
    ) == ("in", None, None, "title")


def test_result_is_printed_or_saved(spark, tmp_path, capsys):
    input_dir = write_inputs(
        tmp_path / "in", sheet_rows=sheet_rows((2020, 1), ("a", [[1.5, 2, 3]]))
    )
    cli.main(["cell_measures", input_dir, "--cols", "0"])
    assert "1.500000" in capsys.readouterr().out
    cli.main(
        [
            "cell_measures",
            input_dir,
            "--cols",
            "1",
            "2",
            "--save",
            str(tmp_path / "out"),
        ]
    )
    assert pick(spark.read.parquet(str(tmp_path / "out")), "value") == [(2,), (3,)]

import pytest

from linkfield import cli
from tests.tables import read_output_lines, write_text


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_missing_paths_exit_with_usage_error(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command])
    assert exc_info.value.code == 2
    assert f"usage: linkfield {command}" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "query no_such_query data",
        "pagerank-square out 0",
        "triangles-walks in out --method guess",
    ],
)
def test_invalid_arguments_exit_with_usage_error(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2


def test_rerun_fails_without_overwriting_output(spark, tmp_path, capsys):
    arguments = [
        "filter-edges",
        write_text(tmp_path / "in", a="1,2 7,8"),
        str(tmp_path / "out"),
    ]
    assert cli.main([*arguments, "--max-id", "5"]) == 0
    assert cli.main(arguments) == 1
    assert "already exists" in capsys.readouterr().err
    assert read_output_lines(tmp_path / "out") == ["1,2"]


def test_named_query_writes_parquet_output(spark, sample_dir, tmp_path):
    assert (
        cli.main(
            ["query", "top_followed", sample_dir, "--output", str(tmp_path / "top")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 100

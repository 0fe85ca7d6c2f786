"""Test the command-line interface. All usernames and passwords are dummy values."""

from shutil import copy

import pytest

from ringwright import cli
from ringwright.operators.export import read_export
from ringwright.sources.properties import read_properties
from tests.exported import assert_exported, compound_inputs, sample_inputs
from tests.plain_chemistry import read_smiles


def properties(path, url):
    path.write_text(f"url={url}\nusername=someone\npassword=made-up\n")
    return path


def run_cli(*arguments):
    return cli.main([str(argument) for argument in arguments])


def test_export_selects_input_and_overwrites_output(
    spark, awkward_data, tmp_path, capsys
):
    chembl_props, registry_props = (
        properties(tmp_path / name, awkward_data)
        for name in ("ChEMBL_2.props", "registry.props")
    )
    (tmp_path / "ids.txt").write_text("SAME\nUNKNOWN\n")
    output_dir = tmp_path / "out"
    for arguments, inputs in (
        ([chembl_props], compound_inputs(awkward_data)),
        ([registry_props], sample_inputs(awkward_data)),
        (
            [chembl_props, tmp_path / "ids.txt"],
            [("SAME", "CCO", read_smiles("CCO")), ("UNKNOWN", None, None)],
        ),
    ):
        assert run_cli("export", *arguments, "--output", output_dir) == 0
        assert_exported(read_export(spark, str(output_dir)).collect(), inputs)
        stdout_lines = capsys.readouterr().out.splitlines()
        assert " |-- struc_id: string (nullable = true)" in stdout_lines
        assert (
            1
            < sum(line.startswith("|") for line in stdout_lines)
            <= 1 + cli.PREVIEW_ROWS
        )


@pytest.mark.parametrize(
    "arguments",
    [
        "",
        "export",
        "export {0}/no_url.props --output {0}/out",
        "export {0}/absent.props --output {0}/out",
        "export {0}/good.props {0}/absent.txt --output {0}/out",
        "export {0}/good.props --output {0}",
        "export-ranges {0}/good.props r1 --output {0}",
        "run compound_relation {1} {0}/good.props",
        "export-ranges {0}/good.props ../up --output {0}/out",
        "load {0}/good.props {0}/no_url.props {0}/good.props",
        "run no_such_job {0} {0}/out",
        "run similarity_search {0} {0}/out --set bottom=3",
        "run similarity_search {0} {0}/out --set top=many",
        "watch id_queue {0} {0}/out",
    ],
)
def test_rejects_invalid_arguments_without_writing_output(
    spark, empty_data, tmp_path, capsys, arguments
):
    input_files = {
        properties(tmp_path / "good.props", empty_data),
        properties(tmp_path / "no_url.props", ""),
    }
    with pytest.raises(SystemExit) as exc_info:
        run_cli(*arguments.format(tmp_path, empty_data).split())
    assert exc_info.value.code == 2 and "usage:" in capsys.readouterr().err
    assert set(tmp_path.iterdir()) == input_files


def test_load_warns_when_directory_has_no_result_files(spark, tmp_path, caplog):
    (tmp_path / "empty/_hidden").mkdir(parents=True)
    (tmp_path / "empty/_hidden/part.csv").write_text("A\n")
    assert (
        run_cli(
            "load",
            properties(tmp_path / "target.props", tmp_path),
            "a:b",
            tmp_path / "empty",
        )
        == 0
    )
    assert "holds no result file" in caplog.text


def test_jobs_are_listed_and_run_with_options(spark, awkward_data, tmp_path, capsys):
    assert run_cli("jobs") == 0
    assert "top_fragments_per_source [top=25]" in capsys.readouterr().out
    assert (
        run_cli(
            "run", "top_fragments_per_source", awkward_data, tmp_path, "--set", "top=2"
        )
        == 0
    )
    assert {row.rank_no for row in spark.read.parquet(str(tmp_path)).collect()} == {
        1,
        2,
    }


def test_watch_once_processes_available_files(spark, awkward_data, tmp_path, capsys):
    for name in ("lists", "loads"):
        (tmp_path / name).mkdir()
    (tmp_path / "lists/hits.txt").write_text("SAME\nSAME\n")
    copy(f"{awkward_data}/loaded_fragments.parquet", tmp_path / "loads")
    assert (
        run_cli(
            "watch",
            "id_queue",
            tmp_path / "lists",
            tmp_path / "queue",
            "--data",
            awkward_data,
            "--once",
        )
        == 0
    )
    assert "|SAME|CCO|2|" in capsys.readouterr().out.replace(" ", "")
    assert (
        run_cli(
            "watch",
            "load_progress",
            tmp_path / "loads",
            tmp_path / "progress",
            "--once",
        )
        == 0
    )
    assert "minute_start" in capsys.readouterr().out


def test_reads_java_properties_from_path_or_uri(spark, tmp_path):
    path = tmp_path / "a.props"
    path.write_text(
        "\ufeffurl : jdbc:x://host/db?a=b\n# note\npassword=p\\u00e9\\\n   \\#1\nempty\n",
        encoding="utf-8",
    )
    expected = {"url": "jdbc:x://host/db?a=b", "password": "pé#1", "empty": ""}
    assert (
        read_properties(spark, str(path))
        == read_properties(spark, path.as_uri())
        == expected
    )

"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from farelens import catalog
from farelens.cli import main
from tests.awkward_data import raw_files


def test_list_prints_all_catalog_entries_with_descriptions(capsys):
    main(["list"])
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert {*catalog.JOBS, *catalog.REPORTS, *catalog.STREAMS} < {
        name for name, _ in entries
    }


def test_report_prints_or_writes_output(spark, awkward_dir, tmp_path, capsys):
    main(["report", "licence_names", "--data", awkward_dir])
    assert "Uber" in capsys.readouterr().out
    output_args = ["--output", str(tmp_path), "--format", "csv"]
    main(["report", "sampled_for_hire_mix", "--data", awkward_dir, *output_args])
    assert list(Path(capsys.readouterr().out.strip()).glob("*.csv"))
    assert (tmp_path / "tables" / "sample_description").is_dir()


def test_runs_job_on_csv_files(spark, tmp_path, capsys):
    (tmp_path / "for_hire_rides").mkdir()
    (tmp_path / "for_hire_rides" / "a.csv").write_text(
        "hvfhs_license_num,SR_Flag\nHV0004,1\n"
    )
    path_args = ["--input", str(tmp_path), "--output", f"{tmp_path}/out"]
    main(["run", *path_args, "--job", "for_hire_study"])
    main(["show", f"{tmp_path}/out/for_hire_study/result"])
    assert "Via" in capsys.readouterr().out


def test_lands_and_ingests_raw_files(spark, tmp_path, capsys):
    (tmp_path / "raw").mkdir()
    for name, lines in raw_files().items():
        (tmp_path / "raw" / name).write_text("\n".join(lines))
    main(["land", "--input", f"{tmp_path}/raw", "--lines", f"{tmp_path}/csv_lines"])
    main(
        [
            "stream",
            "csv_ingest",
            "--landing",
            str(tmp_path),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    main(["show", f"{tmp_path}/out/trips", "--rows", "50"])
    assert capsys.readouterr().out.count("yellow_2009_train_1.csv") == 17


def test_exit_message_names_missing_input(spark, tmp_path):
    with pytest.raises(SystemExit, match="has no folder green_trips"):
        main(["run", "--input", str(tmp_path), "--output", f"{tmp_path}/out"])


def test_scoring_stream_requires_training_data():
    with pytest.raises(SystemExit, match="--data"):
        main(["stream", "tip_scoring", "--landing", "a", "--output", "b"])

import datetime as dt

import pytest

from datalathe import cli
from datalathe.sources.writers import read_published
from datalathe.streaming.runner import Pace
from tests.helpers import rows, write_input


def test_parses_options_into_typed_job_parameters():
    command = (
        "stream_drift_monitor --data-dir in --monitor-from 2024-01-02 --poll-seconds 5"
    )
    options = vars(cli.build_parser().parse_args(command.split()))
    assert options.pop("job").__name__ == "stream_drift_monitor"
    assert options == {
        "data_dir": "in",
        "monitor_from": dt.date(2024, 1, 2),
        "pace": Pace(poll_seconds=5),
    }


def test_runs_job_and_writes_result(spark, tmp_path):
    data_dir = write_input(tmp_path, "corpus_lines", [(1, "one two three four")])
    (tmp_path / "seeds.txt").write_text("Two\n")
    common_args = [
        "--model-dir",
        str(tmp_path / "model"),
        "--next-words",
        "2",
        "--result-dir",
        str(tmp_path / "out"),
    ]
    cli.main(["next_word_generation", "--data-dir", data_dir, *common_args])
    cli.main(
        ["extend_seeds", "--seeds-path", str(tmp_path / "seeds.txt"), *common_args]
    )
    assert rows(read_published(spark, str(tmp_path / "out"))) == [
        ("Two", "Two three four")
    ]

"""Test the command-line interface."""

from pageloom import cli
from pageloom.jobs import get_all_jobs
from tests.builders import row_multiset, write_input_tables, student


def test_help_lists_every_job_and_each_job_has_docstring():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in get_all_jobs().items()
    )


def test_job_parameters_become_typed_options():
    def parse(line):
        return cli.build_parser().parse_args([*line.split(), "--data-dir", "in"])

    assert parse("best_fitting_roles --top 5").top == 5
    assert parse("gold_domains --keep-roots").keep_roots is True
    assert parse("refresh_silver_tables --tables Roles Offers").tables == [
        "Roles",
        "Offers",
    ]


def test_runs_job_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_input_tables(tmp_path, students=[student("ann", "w")])
    cli.main(["student_bridge", "--data-dir", data_dir, "--save", f"{tmp_path}/out"])
    assert row_multiset(spark.read.parquet(f"{tmp_path}/out")) == {
        ("ann", "0ann", "ann", "w"): 1
    }

"""End-to-end CLI tests, from loading an export to generating a report."""

from collections import Counter

import pytest

from lacuna import schemas
from lacuna.cli import BATCH_COMMANDS, STREAM_COMMANDS, main
from tests.scenarios import SEA, make_timestamp, make_queue_message, record, span
from tests.support import collect_row_counts, write_table


@pytest.mark.parametrize("command", [*BATCH_COMMANDS, *STREAM_COMMANDS])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and f"lacuna {command}" in capsys.readouterr().out


def test_end_to_end_workflow(spark, tmp_path, capsys):
    export = {
        schemas.COLLECTIONS: [(SEA, make_timestamp("01-01"), None)],
        schemas.GAPS: [(1, *span("01-01", "01-09"))],
        schemas.REASONS: [(*span("01-01", "01-02"), "launch")],
        schemas.TOLERANCES: [],
    }
    for table, rows in export.items():
        write_table(tmp_path / "export" / f"{table.name}.parquet", table.schema, rows)
    write_table(
        tmp_path / "in" / "a.parquet",
        schemas.QUEUE_MESSAGES.schema,
        [make_queue_message("m", 1, "ingest", record("01-03", "01-04"))],
    )

    def run_cli(command):
        main(f"{command} --state {{0}}/state".format(tmp_path).split())

    run_cli("bootstrap --export {0}/export")
    run_cli("maintain --ingest-queue {0}/in --deletion-queue {0}/out --once")
    run_cli("gaps --short-name SEA --version 1.0 --unknown-only --output {0}/answer")
    assert collect_row_counts(spark.read.parquet(str(tmp_path / "answer"))) == Counter(
        [(make_timestamp("01-05"), make_timestamp("01-09"), None)]
    )
    run_cli("reasons --short-name SEA --version 1.0")
    assert "launch" in capsys.readouterr().out
    run_cli("report --location {0}/reports --as-of 2000-06-01")
    assert [len(file.read_text().splitlines()) for file in tmp_path.rglob("*.csv")] == [
        3
    ]
    run_cli("audit")
    run_cli("show --table audit_counts")
    assert "gap_overlap" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="unregistered"):
        run_cli("gaps --short-name LAND --version 1")


def test_analyse_uses_as_of_argument(spark, data_dir, tmp_path):
    main(
        f"analyse monthly_coverage --folder {data_dir}/sf0.001 --as-of 2020-02-10 --output {tmp_path}/out".split()
    )
    assert (
        str(
            max(
                row.month_start
                for row in spark.read.parquet(f"{tmp_path}/out").collect()
            )
        )
        == "2020-02-01"
    )

"""Tests for the corpus query CLI."""

from lacuna.llm.__main__ import main
from lacuna.llm.queries import benchmark_leaks
from tests.support import collect_row_counts


def test_writes_query_result_to_output_folder(spark, data_dir, tmp_path):
    input_dir = str(data_dir / "sf0.001")
    output_dir = str(tmp_path / "leaks")
    main(["benchmark_leaks", "--folder", input_dir, "--output", output_dir])
    assert collect_row_counts(spark.read.parquet(output_dir)) == collect_row_counts(
        benchmark_leaks(spark, input_dir)
    )

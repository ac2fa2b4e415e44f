"""Tests for running jobs from the command line."""

import pytest

from shipshelf.cli import discover_jobs, build_parser, main
from tests.support.tables import get_dataset_path, records


def test_options_are_passed_to_job_as_text_or_json(spark, tmp_path):
    result_path = str(tmp_path / "result")
    main(
        [
            "product_details",
            "--source",
            get_dataset_path("sf0.001"),
            "--product-ids",
            "[2, 3]",
            "--result",
            result_path,
        ]
    )
    assert records(spark.read.parquet(result_path).select("product_id").distinct()) == [
        (2,),
        (3,),
    ]


def test_prints_rows_when_result_path_is_omitted(capsys):
    main(
        ["top_rated_products", "--source", get_dataset_path("sf0.001"), "--limit", "1"]
    )
    assert "avg_rating" in capsys.readouterr().out


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    for name in discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out

"""End-to-end tests for the corpus pipeline. The toxic word and the credential are synthetic."""

import pytest

import corpus_pipeline
from shipshelf.llm.tables import CORPUS_SCHEMAS
from tests.llm.support import documents, random_text, table
from tests.support.tables import records

CLEAN_DOCS = [
    (doc_id, random_text(doc_id, 80), f"source{doc_id % 3}") for doc_id in range(100)
]
TOXIC_DOCS = [
    (doc_id, f"{random_text(doc_id, 80)} grumph", "source0")
    for doc_id in range(100, 120)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "source1"),
    (201, CLEAN_DOCS[1][1] + " more", None),
]
CONTAMINATED_DOCS = [
    (300, f"{random_text(300, 100)} {random_text(0.5, 30)}", "source2")
]
DOCS_WITH_SECRETS = [(400, f"{random_text(400, 20)} password=Made4TheTest", "source2")]
EDGE_CASE_DOCS = [
    (500, None, None),
    (501, "", "source0"),
    (502, random_text(502, 100_000), None),
]


def write_corpus(spark, folder, rows) -> str:
    labels = [(doc_id, 1, int(doc_id >= 100)) for doc_id in range(115)] + [
        (None, 1, 1),
        (115, None, None),
    ]
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    for name, table_rows in (
        ("labels", labels),
        ("benchmark", [(1, random_text(0.5, 30)), (2, None)]),
    ):
        table(spark, CORPUS_SCHEMAS[name], table_rows if rows else []).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_applies_each_stage_and_skips_completed_stages_on_rerun(
    spark, tmp_path, monkeypatch
):
    rows = (
        CLEAN_DOCS
        + TOXIC_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + DOCS_WITH_SECRETS
        + EDGE_CASE_DOCS
    )
    source = write_corpus(
        spark, tmp_path, [*rows, CLEAN_DOCS[5], (None, "no id", None)]
    )
    output = tmp_path / "output"
    mix = corpus_pipeline.run(spark, source, str(output))

    remaining_ids = {None, *(row[0] for row in rows)}
    columns = documents(spark, []).columns
    for (name, _), dropped_rows in zip(
        corpus_pipeline.STAGES,
        [TOXIC_DOCS, [*DUPLICATE_DOCS, (None,)], CONTAMINATED_DOCS, []],
    ):
        stage_df = spark.read.parquet(str(output / name / "1"))
        remaining_ids -= {row[0] for row in dropped_rows}
        assert (
            stage_df.columns == columns
            and {doc_id for (doc_id,) in records(stage_df, "doc_id")} == remaining_ids
        )
    masked = f"{random_text(400, 20)} password=[SECRET]"
    expected = sorted(
        [*(row[:2] for row in CLEAN_DOCS + EDGE_CASE_DOCS), (400, masked)]
    )
    assert records(stage_df, "doc_id", "text") == expected
    copies = records(mix.filter("doc_id = 400"), "text", "n_chars", "epoch")
    assert copies == [(masked, len(masked), epoch) for epoch in (1, 2)]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES],
    )
    assert records(corpus_pipeline.run(spark, source, str(output))) == records(mix)


def test_empty_input_produces_empty_mix(spark, tmp_path):
    assert records(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []

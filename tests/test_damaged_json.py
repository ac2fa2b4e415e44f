"""Tests for handling malformed JSON. All inputs are synthetic and deliberately corrupted."""

from pyspark.sql.functions import col

from shipshelf.catalog import jobs as catalog
from shipshelf.catalog.requests import CREATE_ORDER
from shipshelf.changes import pull_requests
from shipshelf.failures import comments
from shipshelf.functions.documents import parse_document
from shipshelf.results import contract_tests
from shipshelf.results.runs import extract_runs
from tests.support.tables import at, make_dataframe, records, write_source


def test_parse_document_rejects_trailing_content(spark):
    suffixes = ["", " \n", ',"x":1', ',"complete":true}', "]", "],[", ",{}", " {}", "}"]
    df = spark.createDataFrame(
        [(suffix, '{"a":1}' + suffix) for suffix in suffixes],
        "tail string, text string",
    )
    assert records(
        df.filter(parse_document(col("text"), "struct<a int>").isNotNull()), "tail"
    ) == [("",), (" \n",)]


def test_trailing_content_and_unparseable_fields_are_type_violations(spark, tmp_path):
    bodies = [
        '{"quantity":7},"x":1',
        '{"quantity":{"a":1,"a":2},"product_id":1}',
        '{"other":{"a":1,"a":2},"product_id":1,"quantity":2}',
        '{"product_id":{"a":1,"a":{"quantity":9}},"quantity":3}',
    ]
    base_request = {"route": CREATE_ORDER, "product_id": 1, "received_at": at()}
    requests = [
        base_request | {"request_id": n, "body": body} for n, body in enumerate(bodies)
    ]
    source = write_source(
        tmp_path, write_requests=requests, products=[{"id": 1, "stock": 50}]
    )
    responses = records(
        catalog.order_intake(spark, source), "request_id", "quantity", "status"
    )
    assert responses == [(0, 1, 201), (1, None, 500), (2, 2, 201), (3, 3, 201)]
    violations = records(
        catalog.request_contract_violations(spark, source),
        "request_id",
        "field",
        "rule",
    )
    assert violations == [
        (0, "$", "type"),
        (1, "quantity", "type"),
        (3, "product_id", "type"),
    ]


def test_file_listing_continues_past_non_object_entries_and_malformed_empty_page(spark):
    pages = [
        '[],"x":1',
        '[{"filename":"a.py"},7,[{"filename":"no.py"}],"{}",{"filename":"b.py"}]',
    ]
    pushes_df = make_dataframe(
        spark,
        "pr_pushes",
        [{"deployment_id": 1, "file_pages": pages, "pr_json": '{"number":1},"x":1'}],
    )
    files = records(
        pull_requests.parse_file_listings(pushes_df), "position", "filename"
    )
    assert files == [(1, "a.py"), (2, None), (3, None), (4, None), (5, "b.py")]
    assert records(pull_requests.analyze_pushes(pushes_df), "backend_files") == [(2,)]
    assert records(pull_requests.with_metadata(pushes_df), "readable") == [(False,)]


def test_non_object_step_counts_as_failed(spark):
    documents = [
        '{"success":true,"inProgress":false},"x":1',
        '{"testCaseResults":[1,{"testStepResults":[{"success":true},"x"]}],"success":true,"inProgress":false}',
    ]
    rows = [
        {"name": str(n), "kind": "TestRun", "contract_json": text}
        for n, text in enumerate(documents)
    ]
    totals_df = contract_tests.count_steps_by_outcome(
        contract_tests.parse_results(
            extract_runs(make_dataframe(spark, "test_resources", rows))
        )
    )
    assert records(totals_df, "verdict", "passed_steps", "failed_steps") == [
        ("passed", 1, 1),
        ("unreadable", None, None),
    ]


def test_non_object_parts_in_agent_reply_are_skipped(spark):
    reply = '{"result":{"artifacts":[0,{"parts":[{"kind":"text","text":"a"},"stray",{"kind":"text","text":"b"}]}]}}'
    reports_df = make_dataframe(spark, "failure_reports", [{"agent_reply": reply}])
    assert records(comments.extract_agent_analyses(reports_df), "analysis") == [
        ("a\nb",)
    ]


def test_recorded_responses_are_validated_and_partitioned_by_outcome(
    spark, tmp_path, folder
):
    reviews = [
        '{"id":1,"author":"a","rating":5,"comment":null,"created_at":"2026-03-01T00:00:00+01:00"}',
        '{"id":2,"author":null,"rating":"5","created_at":"2026-02-30T00:00:00Z"}',
        '{"id":3,"rating":4.5,"created_at":"2026-03-01"}',
        "",
        '{"id"',
    ]
    (tmp_path / "recorded" / "Review").mkdir(parents=True)
    (tmp_path / "recorded" / "Review" / "1.json").write_text("\n".join(reviews))
    result_df = catalog.response_contract_check(
        spark, "", folder.path, recorded=str(tmp_path / "recorded")
    )
    assert records(result_df, "id", "violations") == [
        (None, "$:type"),
        (1, ""),
        (2, "author:type,created_at:format,rating:type"),
        (3, "author:required,created_at:format,rating:type"),
    ]
    assert records(
        spark.read.parquet((folder / "checked_responses/passed=true").path), "body"
    ) == [(reviews[0],)]
    assert records(spark.read.parquet((folder / "response_totals").path)) == [
        ("Review", 1, 3)
    ]

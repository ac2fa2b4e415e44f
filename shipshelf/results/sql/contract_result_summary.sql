WITH documents AS (
    SELECT name, preview, try_cast(contract_json AS JSON) AS doc,
        doc -> '$.testCaseResults[*].testStepResults[*]' AS steps,
        CASE
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN (doc -> 'inProgress')::VARCHAR IS DISTINCT FROM 'false' THEN 'in_progress'
            WHEN (doc -> 'success')::VARCHAR = 'true' THEN 'passed'
            ELSE 'failed'
        END AS verdict
    FROM test_resources WHERE kind = 'TestRun' AND contract_json IS NOT NULL
), counted AS (
    SELECT *, if(verdict IN ('passed', 'failed'), steps, NULL) AS final_steps FROM documents
)
SELECT name AS run_name, preview, verdict, len(final_steps) AS total_steps,
    len([s FOR s IN final_steps IF json_extract(s, 'success')::VARCHAR = 'true']) AS passed_steps,
    total_steps - passed_steps AS failed_steps
FROM counted

WITH cases AS (
    SELECT name, unnest(doc -> '$.testCaseResults[*]') AS test_case
    FROM (SELECT name, try_cast(contract_json AS JSON) AS doc FROM test_resources WHERE kind = 'TestRun')
    WHERE (doc -> '$.inProgress')::VARCHAR = 'false'
), steps AS (
    SELECT name, coalesce(test_case ->> 'operationName', '?') AS operation,
        (step -> 'success')::VARCHAR IS DISTINCT FROM 'true' AS failed,
        coalesce(step ->> 'message', 'schema violation') AS message
    FROM (SELECT *, unnest(test_case -> '$.testStepResults[*]') AS step FROM cases)
)
SELECT operation, count(*) AS steps, count(*) FILTER (failed) AS failed_steps,
    count(DISTINCT name) FILTER (failed) AS failed_runs,
    first(message ORDER BY times DESC, message) FILTER (failed) AS top_message
FROM (SELECT *, count(*) OVER (PARTITION BY operation, failed, message) AS times FROM steps)
GROUP BY operation

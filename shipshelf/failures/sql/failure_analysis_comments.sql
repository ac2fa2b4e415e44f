WITH replies AS (
    SELECT *, try_cast(agent_reply AS JSON) AS doc,
        [p ->> 'text' FOR p IN json_extract(doc, '$.result.artifacts[*].parts[*]')
            IF (p ->> 'kind') = 'text' AND (p ->> 'text') IS NOT NULL] AS from_artifacts,
        [p ->> 'text' FOR p IN json_extract(doc, '$.result.status.message.parts[*]')
            IF (p ->> 'kind') = 'text' AND (p ->> 'text') IS NOT NULL] AS from_status
    FROM failure_reports
)
SELECT name AS report_name, preview,
    CASE
        WHEN agent_reply IS NULL THEN 'Missing'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' OR (doc ->> '$.error') IS NOT NULL
            OR (doc ->> '$.result.status.state') = 'failed' THEN 'Failed'
        ELSE 'Succeeded'
    END AS phase,
    CASE
        WHEN phase <> 'Succeeded' THEN NULL
        WHEN len(from_artifacts) > 0 THEN array_to_string(from_artifacts, chr(10))
        WHEN len(from_status) > 0 THEN array_to_string(from_status, chr(10))
    END AS analysis,
    CASE
        WHEN failed_suite IN ('contract', 'migration') THEN 'HIGH'
        WHEN diagnoses[-1].category = 'infrastructure' THEN 'INFO'
        WHEN diagnoses[-1].category = 'test-reliability' THEN 'LOW'
        ELSE 'MEDIUM'
    END AS risk_level
FROM replies

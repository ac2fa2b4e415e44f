WITH levels(level, kept) AS (
    VALUES ('C1', ['PodLog', 'JobLog']), ('C2', ['PodLog', 'JobLog', 'KubernetesEvent']),
        ('C3', ['PodLog', 'JobLog', 'KubernetesEvent', 'TestResult']), ('C4', NULL), ('C5', NULL)
), reports AS (
    SELECT evidence, true_category, upper(coalesce(nullif(level, ''), 'C5')) AS captured
    FROM failure_reports WHERE true_category IS NOT NULL
), texts AS (
    SELECT level, true_category,
        [e FOR e IN evidence IF kept IS NULL OR list_contains(kept, e.type)] AS items
    FROM reports JOIN levels ON level <= captured WHERE captured IN (SELECT level FROM levels)
), diagnosed AS (
    SELECT level, true_category, lower(array_to_string([e.message FOR e IN items], chr(10))) AS text,
        lower(array_to_string([e.message FOR e IN items IF e.type = 'TraceSpan'], chr(10))) AS spans,
        lower(array_to_string([e.message FOR e IN items IF e.type IN ('PodLog', 'JobLog')], chr(10))) AS logs
    FROM texts
), categorized AS (
    SELECT level, true_category,
        CASE
            WHEN regexp_matches(text, 'evicted|notready|oomkilled') THEN 'infrastructure'
            WHEN regexp_matches(text, 'deadlock|foreign key|relation|column') THEN 'database'
            WHEN regexp_matches(text, 'not set|configmap') THEN 'configuration'
            WHEN contains(spans, 'slow') AND contains(logs, 'timeout') THEN 'observability'
            WHEN regexp_matches(text, 'traceback|exception|assertionerror') THEN 'application'
            WHEN regexp_matches(text, 'flaky|retry') THEN 'test-reliability'
            ELSE 'unknown'
        END AS category
    FROM diagnosed
)
SELECT level, true_category, count(*) AS reports, count(*) FILTER (category = true_category) AS hits,
    count(*) FILTER (category = 'unknown') AS undiagnosed, hits / reports AS accuracy
FROM categorized
GROUP BY level, ROLLUP (true_category)

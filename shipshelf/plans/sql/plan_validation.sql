WITH plans AS (
    SELECT name, preview, produced_at, coalesce(confidence, 0) AS confidence,
        list_distinct([t.suite FOR t IN coalesce(must_run, [])]) AS must,
        list_distinct([t.suite FOR t IN coalesce(should_run, [])]) AS should,
        list_distinct([t.suite FOR t IN coalesce(can_skip, [])]) AS skippable
    FROM test_resources WHERE kind = 'TestPlan'
), judged AS (
    SELECT *, list_sort(list_intersect(must, skippable)) AS both_lists,
        CASE
            WHEN produced_at IS NULL THEN NULL
            WHEN len(both_lists) > 0 THEN 'conflict'
            WHEN confidence < 70 THEN 'confidence ' || confidence || '% < threshold 70%'
        END AS reason,
        CASE WHEN produced_at IS NULL THEN 'Pending' WHEN reason IS NULL THEN 'Accepted' ELSE 'Rejected' END AS verdict
    FROM plans
)
SELECT name AS plan_name, preview, verdict, reason, coalesce(array_to_string(both_lists, ','), '') AS conflicts,
    CASE verdict
        WHEN 'Accepted' THEN coalesce(array_to_string(list_sort(list_distinct(must || should)), ','), '')
        WHEN 'Rejected' THEN 'contract,e2e,migration,regression,smoke'
        ELSE ''
    END AS selected
FROM judged

WITH lists AS (
    SELECT name AS plan_name, confidence,
        list_distinct([t.suite FOR t IN coalesce(must_run, [])]) AS must,
        list_distinct([t.suite FOR t IN coalesce(should_run, [])]) AS should,
        list_distinct([t.suite FOR t IN coalesce(can_skip, [])]) AS skippable
    FROM test_resources WHERE kind = 'TestPlan' AND produced_at IS NOT NULL
), plans AS (
    SELECT plan_name,
        CASE WHEN confidence >= 70 AND NOT list_has_any(must, skippable) THEN list_distinct(must || should)
            ELSE ['contract', 'e2e', 'migration', 'regression', 'smoke']
        END AS selected
    FROM lists
), runs AS (
    SELECT name AS run_name, preview, plan_name,
        list_distinct([r.suite FOR r IN coalesce(results, []) IF r.status IN ('Succeeded', 'Failed')]) AS executed
    FROM test_resources WHERE kind = 'TestRun' AND finished_at IS NOT NULL
)
SELECT run_name, preview, plan_name,
    list_sort([s FOR s IN selected IF NOT list_contains(executed, s)]) AS missing,
    if(selected IS NULL, NULL, list_sort([s FOR s IN executed IF NOT list_contains(selected, s)])) AS surplus,
    CASE
        WHEN selected IS NULL THEN 'no_plan'
        WHEN len(missing) > 0 THEN 'incomplete'
        WHEN len(surplus) > 0 THEN 'exceeded'
        ELSE 'followed'
    END AS verdict
FROM runs LEFT JOIN plans USING (plan_name)

WITH RECURSIVE holdings AS (
    SELECT DISTINCT name, e.id FROM (SELECT name, unnest(evidence) AS e FROM failure_reports) WHERE e.relevance = 'high'
), links AS MATERIALIZED (
    SELECT DISTINCT a.name AS one, b.name AS other FROM holdings a JOIN holdings b USING (id)
), reachable(name, reached) AS (
    SELECT name, name FROM failure_reports
    UNION
    SELECT name, other FROM reachable JOIN links ON one = reached
)
SELECT name AS report_name, cluster_name, count(*) OVER incident AS cluster_reports,
    count(DISTINCT preview) OVER incident AS cluster_previews, min(detected_at) OVER incident AS first_detected_at
FROM failure_reports JOIN (SELECT name, min(reached) AS cluster_name FROM reachable GROUP BY name) USING (name)
WINDOW incident AS (PARTITION BY cluster_name)

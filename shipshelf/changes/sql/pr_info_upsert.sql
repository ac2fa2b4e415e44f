SELECT pr_number, deployment_id, doc ->> 'title' AS title, doc ->> '$.user.login' AS author,
    doc ->> '$.base.ref' AS base_branch, doc ->> '$.head.ref' AS head_branch, doc ->> '$.head.sha' AS head_sha,
    doc ->> 'state' AS state, try_cast(doc ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
    left(coalesce(doc ->> 'body', ''), 500) AS body
FROM (SELECT *, try_cast(pr_json AS JSON) AS doc FROM pr_pushes)
WHERE (doc ->> '$.number') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY pr_number ORDER BY pushed_at DESC, deployment_id DESC) = 1

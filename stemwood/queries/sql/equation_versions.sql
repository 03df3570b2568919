-- Every version of every application, with all its columns.
WITH events AS (
    SELECT *, changed_at AS valid_from, lead(changed_at) OVER timeline AS valid_to,
        (count_if(change_kind = 'upsert') OVER timeline)::INTEGER AS version_no
    FROM (
        SELECT *, 'upsert' AS change_kind FROM equation_application
        UNION ALL BY NAME FROM {{cleaned_changes}}
    )
    WINDOW timeline AS (
        PARTITION BY equation_application_id ORDER BY changed_at NULLS FIRST, change_id
    )
)
SELECT * FROM events WHERE change_kind = 'upsert'

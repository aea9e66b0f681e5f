WITH figures AS (
    SELECT 'l1' AS layout, [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM {{sources/harmonize_l1}}
    UNION ALL
    SELECT 'l2', [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
    FROM {{sources/harmonize_l2}}
)
SELECT layout, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_count
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (layout)) INTO NAME column_name VALUE counts)

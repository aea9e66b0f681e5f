WITH header_columns AS (
    SELECT file_name, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name
    FROM csv_records WHERE is_header
), cells AS (
    SELECT c.*, r.fields[c.position] AS v
    FROM header_columns c LEFT JOIN csv_records r ON r.file_name = c.file_name AND NOT r.is_header
)
SELECT file_name, position, column_name,
    CASE WHEN count(v) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(v, '[+-]?\d+')) AND count(try_cast(v AS INT)) = count(v)
            THEN 'int'
        WHEN bool_and(regexp_full_match(v, '[+-]?\d+')) AND count(try_cast(v AS BIGINT)) = count(v)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(v, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'))
            AND count_if(isfinite(try_cast(v AS DOUBLE))) = count(v) THEN 'double'
        WHEN bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d') AND v >= '0001')
            AND count(try_cast(v AS DATE)) = count(v) THEN 'date'
        WHEN bool_and(regexp_full_match(v, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'))
            AND min(v) >= '0001' AND count(try_cast(v AS TIMESTAMP)) = count(v) THEN 'timestamp'
        WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string' END AS inferred_type,
    count(v) AS value_count
FROM cells
GROUP BY file_name, position, column_name

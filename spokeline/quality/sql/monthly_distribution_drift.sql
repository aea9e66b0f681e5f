WITH dated AS (
    SELECT date_trunc('month', start_date)::DATE AS month_start, * FROM trips WHERE start_date IS NOT NULL
), cells AS (
    SELECT month_start, column_name, number, NULL AS text
    FROM (SELECT month_start, tripduration, age::DOUBLE AS age FROM dated)
        UNPIVOT INCLUDE NULLS (number FOR column_name IN (tripduration, age))
    UNION ALL
    SELECT month_start, column_name, NULL, text
    FROM dated UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (start_station_id, end_station_id, rideable_type, member_casual, gender))
), pairs AS (
    SELECT month_start, column_name, lag(month_start) OVER by_month AS previous_month_start,
        count(number) + count(text) AS value_count, lag(value_count) OVER by_month AS previous_count
    FROM cells
    GROUP BY month_start, column_name
    WINDOW by_month AS (PARTITION BY column_name ORDER BY month_start)
    QUALIFY previous_month_start IS NOT NULL
), changes AS (
    SELECT p.*, number,
        count_if(c.month_start = p.month_start) / value_count
            - count_if(c.month_start < p.month_start) / previous_count AS change
    FROM pairs p LEFT JOIN cells c ON c.column_name = p.column_name
        AND c.month_start IN (p.month_start, previous_month_start)
        AND (number IS NOT NULL OR text IS NOT NULL)
    GROUP BY p.month_start, p.column_name, previous_month_start, value_count, previous_count, number, text
)
SELECT month_start, column_name, previous_month_start, value_count, previous_count,
    CASE WHEN least(value_count, previous_count) = 0 THEN NULL
        WHEN column_name IN ('tripduration', 'age') THEN max(abs(running))
        ELSE sum(abs(change)) / 2 END AS distance
FROM (SELECT *, sum(change) OVER (PARTITION BY month_start, column_name ORDER BY number) AS running FROM changes)
GROUP BY month_start, column_name, previous_month_start, value_count, previous_count

SELECT sent_date, messages, redeliveries, delays[(len(delays) + 1) // 2] AS median_delay,
    delays[(99 * len(delays) + 99) // 100] AS p99_delay, delays[-1] AS max_delay
FROM (
    SELECT sent_date, count(*) AS messages, sum(copies - 1)::BIGINT AS redeliveries,
        list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM (
        SELECT message_id, sent_at::DATE AS sent_date, count(*) AS copies,
            (floor(epoch(sent_at)) - floor(epoch(ended_at)))::BIGINT AS delay
        FROM messages
        GROUP BY ALL)
    GROUP BY sent_date)

SELECT * EXCLUDE (message_id, sent_at, versions), message_id, sent_at, versions
FROM latest_messages
JOIN (SELECT ride_id, count(DISTINCT message_id) AS versions FROM messages GROUP BY ride_id)
    USING (ride_id)

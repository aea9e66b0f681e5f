SELECT * EXCLUDE (layout), NULL::BIGINT AS message_id
FROM canonical_trips ANTI JOIN latest_messages USING (ride_id)
UNION ALL BY NAME
SELECT * EXCLUDE (sent_at) FROM latest_messages

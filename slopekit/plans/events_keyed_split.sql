-- Test part of the event table: md5 bucket of '42:' || event_id below 0.1.
SELECT event_id
FROM events
WHERE ('0x' || substr(md5('42:' || CAST(event_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 < 0.1

-- The stored events table once the whole event stream has been read.
SELECT DISTINCT * FROM stage_events

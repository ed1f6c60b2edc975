-- The raw event files, every column.
SELECT * FROM web_events

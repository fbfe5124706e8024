-- The revision events with redelivered copies removed.
SELECT DISTINCT * FROM revisions

-- Deliveries, distinct events, redeliveries, late events and the largest delay per edition and UTC arrival day.
WITH rows AS (
    SELECT wiki_db, event_id,
           DATE '1970-01-01' + CAST(epoch_us(received_at) // 86400000000 AS INTEGER) AS day,
           epoch_us(received_at) - epoch_us(rev_timestamp) AS lag
    FROM revisions
)
SELECT wiki_db, day, count(*) AS deliveries, count(DISTINCT event_id) AS events,
       count(*) - count(DISTINCT event_id) AS redeliveries,
       count(DISTINCT event_id) FILTER (WHERE lag > 3600000000) AS late_events,
       max(lag) // 1000000 AS max_lag_seconds
FROM rows GROUP BY wiki_db, day

WITH RECURSIVE messages AS (SELECT DISTINCT feed_id, batch_id, trip_id FROM trip_feed),
batches AS (
    SELECT batch_id, count(*) AS row_count,
           bool_and(feed_id IN (SELECT feed_id FROM ({warehouse/valid_trip_messages}))) AS valid,
           count(DISTINCT trip_id) = count(*) AND NOT bool_or(trip_id IN (SELECT trip_id FROM trips)) AS fresh
    FROM messages
    GROUP BY batch_id
), contested AS (
    SELECT batch_id, trip_id
    FROM messages JOIN batches USING (batch_id)
    WHERE valid AND fresh
    QUALIFY count(*) OVER (PARTITION BY trip_id) > 1
), queue AS MATERIALIZED (
    SELECT batch_id, list(trip_id) AS wanted, row_number() OVER (ORDER BY batch_id) AS turn
    FROM contested
    GROUP BY batch_id
), served (turn, batch_id, refused, taken) AS (
    SELECT 0::BIGINT, NULL::BIGINT, false, []::BIGINT[]
    UNION ALL
    SELECT queue.turn, queue.batch_id, list_has_any(taken, wanted),
           if(list_has_any(taken, wanted), taken, taken || wanted)
    FROM served JOIN queue ON queue.turn = served.turn + 1
)
SELECT batch_id, row_count, if(NOT valid, 'invalid', if(NOT fresh OR refused, 'duplicate', 'committed')) AS outcome,
       if(outcome = 'committed', row_count, 0) AS stored_trips
FROM batches LEFT JOIN served USING (batch_id)

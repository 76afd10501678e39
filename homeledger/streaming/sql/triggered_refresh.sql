-- uses: queued_pairs
WITH decoded AS (
    SELECT DISTINCT message_id, publish_time,
           if(regexp_full_match(data, '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?'),
              try(decode(from_base64(data))), NULL) AS payload
    FROM refresh_messages
)
SELECT *, if(payload IS NULL, 'rejected', 'refreshed') AS outcome,
       if(payload IS NULL, NULL, (SELECT count(*) FROM snapshots)) AS snapshot_rows,
       if(payload IS NULL, NULL, (SELECT count(*) FROM queued_pairs)) AS queue_rows
FROM decoded

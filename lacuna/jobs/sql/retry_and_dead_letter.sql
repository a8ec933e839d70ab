WITH taken AS (
    SELECT *, (row_number() OVER (PARTITION BY message_id ORDER BY batch_id))::INT AS attempts
    FROM {{judged_deliveries}}
    QUALIFY attempts <= 3
        AND count(cause) OVER (
            PARTITION BY message_id ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) = attempts - 1
)
SELECT message_id, kind, attempts, batch_id AS last_batch_id,
    CASE WHEN cause IS NULL THEN 'applied' WHEN attempts = 3 THEN 'dead_letter' ELSE 'waiting' END AS outcome,
        cause AS last_cause
FROM taken
QUALIFY attempts = max(attempts) OVER (PARTITION BY message_id)

WITH years AS (
    SELECT *, unnest(generate_series(year(start_ts), least(year(end_ts), 2025)))::INT AS calendar_year
    FROM {{gap_reason_overlay}}
    WHERE reason IS NOT NULL
),
pieces AS (
    SELECT *, epoch_us(least(end_ts, TIMESTAMP '2025-07-01', make_date(calendar_year + 1, 1, 1)))
        - epoch_us(greatest(start_ts, make_date(calendar_year, 1, 1))) AS piece_us
    FROM years
)
SELECT translate(
    trim(split_part(reason, ':', 1), ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
) AS cause,
    calendar_year, sum(piece_us)::DOUBLE / 3600000000 AS gap_hours, count(DISTINCT gap_id) AS gap_count,
    count(DISTINCT collection_id) AS collection_count
FROM pieces
WHERE piece_us > 0
GROUP BY ALL

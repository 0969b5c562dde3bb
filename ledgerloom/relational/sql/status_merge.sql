WITH @include history,
@include reports,
latest AS (SELECT DISTINCT ON (tx_id) * FROM reports ORDER BY status_time DESC, update_id DESC)
SELECT t.tx_id, t.status AS old_status, coalesce(l.status, t.status) AS new_status, update_id,
    old_status IS DISTINCT FROM new_status AS changed
FROM transactions t
LEFT JOIN latest l ON t.tx_id = l.tx_id AND coalesce(t.status, '') NOT IN ('success', 'failed')

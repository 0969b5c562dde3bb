WITH blocks AS (SELECT DISTINCT ON (height) * FROM (FROM block_feed UNION ALL FROM blob_feed)),
paired AS (
    SELECT unnest(transactions[:len(statuses)]) AS t, unnest(statuses[:len(transactions)]) AS s FROM blocks
),
uses AS (
    SELECT tx_id, input_index, coalesce(item.owner, item.recipient) AS address
    FROM (SELECT s.id AS tx_id, unnest(range(len(t.inputs))) AS input_index, unnest(t.inputs) AS item FROM paired)
    WHERE octet_length(item.predicate) > 0
)
SELECT 'predicates' AS table_name, 'predicate_address' AS key_columns, count(DISTINCT address) AS row_count,
    count(DISTINCT address) AS distinct_keys, 0::BIGINT AS repeated_keys
FROM uses
UNION ALL
SELECT 'predicate_transactions', 'predicate_id,tx_id,input_index', coalesce(sum(copies), 0)::BIGINT, count(*),
    count(*) FILTER (copies > 1)
FROM (SELECT count(*) AS copies FROM uses GROUP BY address, tx_id, input_index)

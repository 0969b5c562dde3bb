listing AS (
    SELECT *, split_part(object_key, '/', 1) AS prefix, split_part(object_key, '/', 2) AS network,
        split_part(object_key, '/', 3) AS table_name, split_part(object_key, '/', 4) AS file_name,
        TRY_CAST(file_name[1:10] AS BIGINT) AS start_height, TRY_CAST(file_name[12:21] AS BIGINT) AS end_height,
        CASE
            WHEN len(string_split(object_key, '/')) != 4 OR prefix = ''
                OR network NOT IN ('mainnet', 'testnet', 'devnet', 'local') THEN 'stray'
            WHEN table_name = 'metadata' AND file_name = 'latest_block_height.txt' THEN 'marker'
            WHEN table_name IN ('blocks', 'transactions', 'receipts') AND start_height <= end_height
                AND regexp_full_match(file_name, '[0-9]{10}-[0-9]{10}\.avro') THEN 'data'
            ELSE 'stray'
        END AS kind
    FROM lake_objects
),
files AS (SELECT * FROM listing WHERE kind = 'data' AND size_bytes > 0),
cuts AS (
    SELECT prefix, network, start_height AS first_height FROM files
    UNION SELECT prefix, network, end_height + 1 FROM files
),
pieces AS (
    SELECT *, lead(first_height) OVER (PARTITION BY prefix, network ORDER BY first_height) - 1 AS last_height
    FROM cuts QUALIFY last_height IS NOT NULL
),
coverage AS (
    SELECT p.*, t.table_name, count(f.start_height) AS depth
    FROM pieces p
    CROSS JOIN (SELECT unnest(['blocks', 'transactions', 'receipts']) AS table_name) t
    LEFT JOIN files f ON f.prefix = p.prefix AND f.network = p.network AND f.table_name = t.table_name
        AND p.first_height BETWEEN f.start_height AND f.end_height
    GROUP BY ALL
)

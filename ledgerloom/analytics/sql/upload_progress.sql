WITH @include history,
uploads AS (
    SELECT *, max(subsections_number) OVER (PARTITION BY bytecode_root) AS expected_sections,
        subsection_index BETWEEN 0 AND expected_sections - 1 AS counts,
        min(block_height) OVER (PARTITION BY bytecode_root, subsection_index) AS first_height
    FROM transactions
    WHERE type = 'upload' AND status = 'success' AND bytecode_root IS NOT NULL AND subsection_index IS NOT NULL
        AND subsections_number IS NOT NULL
),
bytecodes AS (
    SELECT bytecode_root, expected_sections, count(*) AS upload_count,
        count(DISTINCT subsection_index) FILTER (counts) AS received_sections, list(subsection_index) AS received,
        max(first_height) FILTER (counts) AS last_height
    FROM uploads GROUP BY ALL
)
SELECT * EXCLUDE (received, last_height),
    [i FOR i IN range(least(expected_sections, upload_count + 1)) IF NOT list_contains(received, i)][1]::INT
        AS first_missing,
    first_missing IS NULL AS complete, if(complete, last_height, NULL) AS completed_height
FROM bytecodes

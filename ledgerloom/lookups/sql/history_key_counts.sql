WITH @include requests
SELECT entity, field_name, field_value, (place[1] >> 10) * 1024 AS bucket_start, count(*) AS row_count,
    max(place[1]) AS last_height
FROM indexed WHERE field_value IS NOT NULL GROUP BY ALL

WITH @include requests
SELECT request_id, verdict, if(verdict = 'ok', count(place), NULL) AS remaining_rows,
    min(place[1]) AS first_height, max(place[1]) AS last_height
FROM requests LEFT JOIN matching USING (request_id) GROUP BY request_id, verdict

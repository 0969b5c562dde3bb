reports AS (
    SELECT DISTINCT tx_id, update_id, status_time,
        CASE regexp_replace(lower(status_text), '[ _-]', '', 'g')
            WHEN 'success' THEN 'success'
            WHEN 'submitted' THEN 'submitted'
            WHEN 'failed' THEN 'failed'
            WHEN 'failure' THEN 'failed'
            WHEN 'squeezedout' THEN 'squeezed_out'
            WHEN 'preconfirmationsuccess' THEN 'pre_confirmation_success'
            WHEN 'preconfirmationfailure' THEN 'pre_confirmation_failed'
            WHEN 'preconfirmationfailed' THEN 'pre_confirmation_failed'
        END AS status
    FROM status_updates WHERE status IS NOT NULL
)

WITH @include requests
SELECT request_id, page_position, tx_id, "cursor"
FROM matching WHERE entity = 'transactions' AND page_position <= page_size

WITH @include requests
SELECT request_id, page_position, entity, tx_id, "cursor" FROM matching WHERE page_position <= page_size

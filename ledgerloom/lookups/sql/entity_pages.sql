WITH @include requests
SELECT request_id, page_position, entity, tx_id, "cursor"
FROM matching WHERE entity IN ('inputs', 'outputs', 'receipts') AND page_position <= page_size

WITH @include requests
SELECT request_id, page_position, "cursor"
FROM matching WHERE entity = 'messages' AND page_position <= page_size

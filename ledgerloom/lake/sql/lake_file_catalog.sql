WITH @include listing
SELECT object_key, kind, if(kind != 'stray', COLUMNS(['prefix', 'network']), NULL),
    if(kind = 'data', COLUMNS(['table_name', 'start_height', 'end_height']), NULL),
    kind = 'data' AND size_bytes > 0 AND starts_with(object_key, 'v1/devnet/receipts/')
        AND listing.start_height <= 20000 AND listing.end_height >= 3600 AS selected
FROM listing

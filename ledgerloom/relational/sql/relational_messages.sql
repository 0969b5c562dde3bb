WITH @include feed,
@include feed_messages
SELECT block_height, message_index, block_height || '-' || message_index AS "cursor", type, sender, recipient,
    nonce, amount, data, da_height, block_time
FROM feed_messages

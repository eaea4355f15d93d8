SELECT
    source, topic, partition_no, msg_offset, lower(hex(msg_key)) AS key_hex, size AS n_bytes,
    md5(payload) AS payload_md5, broker_ms,
    list_transform(ifnull(headers, []), lambda h: concat(h.header_key, '=', lower(hex(h.header_value)))) AS header_list
FROM messages

SELECT topic, partition_no, msg_offset, lower(hex(msg_key)) AS key_hex, broker_ms, md5(payload) AS payload_md5
FROM json_messages

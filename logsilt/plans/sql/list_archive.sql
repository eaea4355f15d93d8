SELECT
    path, root IS NOT NULL AS is_data,
    root, topic, folder, generation, partition_no, batch_offset, extension, size_bytes
FROM archive_listing LEFT JOIN data_paths USING (path)
WHERE string_split(path, '/')[-1] != '_SUCCESS'

SELECT *, CASE
    WHEN expected IS NULL THEN 'last'
    WHEN n_records < expected THEN 'short'
    WHEN n_records > expected THEN 'surplus'
    ELSE 'ok'
END AS verdict
FROM batches

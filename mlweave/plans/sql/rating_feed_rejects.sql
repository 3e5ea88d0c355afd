SELECT line_id, file_name, value, reason
FROM ({feed_classified}) WHERE reason IS NOT NULL

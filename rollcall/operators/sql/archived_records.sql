SELECT partition, "offset", timestamp, encode(message) AS value FROM raw_archive

SELECT DISTINCT * EXCLUDE (feed) FROM deliveries

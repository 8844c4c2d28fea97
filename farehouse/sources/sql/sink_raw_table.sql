SELECT * EXCLUDE (access_fee) FROM feeds

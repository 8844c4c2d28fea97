SELECT pulocationid, dolocationid FROM raw UNION SELECT pulocationid, dolocationid FROM resent

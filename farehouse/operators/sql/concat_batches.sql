SELECT _anio::BIGINT AS file_year, _mes::BIGINT AS file_month, * EXCLUDE (_anio, _mes) FROM feeds

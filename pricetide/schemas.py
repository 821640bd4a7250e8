"""Schemas of the pipeline's input tables. All timestamps are timezone-naive wall-clock times."""

RAW_EVENTS = (
    "id BIGINT, batch_id STRING, raw_data STRING, product_id STRING, product_name STRING, "
    "sale_price INT, scraped_at TIMESTAMP_NTZ, consumed_at TIMESTAMP_NTZ"
)
CORRECTIONS = f"correction_id BIGINT, corrected_at TIMESTAMP_NTZ, {RAW_EVENTS}"
BATCH_CONTROL = "batch_id STRING, status STRING, completed_at TIMESTAMP_NTZ"
SCRAPE_RUNS = (
    "batch_id STRING, try_number INT, scheduled_at TIMESTAMP_NTZ, started_at TIMESTAMP_NTZ, "
    "finished_at TIMESTAMP_NTZ, messages_sent INT"
)
MESSAGES = "msg_offset BIGINT, received_at TIMESTAMP_NTZ, payload STRING"
SEARCH_RESPONSES = (
    "response_id BIGINT, batch_id STRING, host STRING, keyword STRING, fetched_at TIMESTAMP_NTZ, "
    "http_status INT, body STRING"
)
MARKETPLACES = "host STRING, platform_name STRING"
QUARANTINE = "msg_offset BIGINT, reason STRING, payload STRING"

"""Select sessions from the feed and ingest them into the bronze layer."""

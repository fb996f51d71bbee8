"""Source data readers and storage for tables and documents."""

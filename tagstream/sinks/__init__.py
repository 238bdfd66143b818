"""Writers for messages, ledgers and tables: files, Kafka and the console."""

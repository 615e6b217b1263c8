"""Sources and sinks: parquet tables, versioned snapshot tables, the payment
topic (Kafka, or a file stand-in offline) and JDBC tables."""

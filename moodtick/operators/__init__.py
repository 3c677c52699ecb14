"""DataFrame -> DataFrame operators: staging, aggregates, prices, anomalies,
scoring and ingestion."""

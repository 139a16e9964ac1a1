"""The racing jobs: ingestion, presentation, season, lap, pit, qualifying, circuit,
data-quality, rating and model plans built from the operators."""

"""Card fraud detection: CSV ingestion, correlations, screening rules and classifier training."""

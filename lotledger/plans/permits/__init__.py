"""Building permit ETL: from the permit office's export, through staging, to a star schema."""

"""Reading, writing and ingesting the HR tables."""

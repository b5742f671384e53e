"""The warehouse storage layer: Parquet directory layout and atomic commits."""

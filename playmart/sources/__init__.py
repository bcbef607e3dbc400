"""Input sources: JSON files in nested folders, the field mapping, and Parquet datasets."""

"""Click prediction models, stored as DataFrames and applied to DataFrames."""

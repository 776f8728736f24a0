"""Data-parallel training with parameters and optimiser state stored in tables."""

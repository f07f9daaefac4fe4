"""Business logic and reports for the price tracker. Every function takes DataFrames and returns a DataFrame."""

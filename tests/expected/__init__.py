"""Plain-Python reference implementations that compute each job's expected output row by row."""

"""Query plans: each function takes DataFrames (or a session and a folder) and
returns a lazy DataFrame."""

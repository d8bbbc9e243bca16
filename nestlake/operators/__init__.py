"""Generic DataFrame operators: unnesting by spec, latest row per key, ordered
batching and keyed merges."""

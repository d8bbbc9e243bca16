"""nestlake: Spark jobs that turn a film and TV catalogue's raw API archives into
analysis tables.

The lake has three zones. Raw holds archived API responses and landed detail
documents. Trusted holds wide tables that flatten each document's nested arrays.
Refined holds dimensions, bridges and facts at title grain, plus the genre
comparisons built on them. Every step is a DataFrame plan, so Catalyst prunes,
pushes down and pipelines it. Python is used only to declare plans.
"""

__all__ = ["session", "sources", "functions", "operators", "sinks", "plans", "streaming"]

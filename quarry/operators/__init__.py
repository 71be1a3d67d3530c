"""Relational building blocks: latest versions, stacked counts, sessions and graph iterations."""

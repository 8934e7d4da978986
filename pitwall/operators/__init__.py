"""Relational building blocks: dedupe, merge, partition writes, versions, ranking."""

"""Incremental refresh of the facts as landed files arrive."""

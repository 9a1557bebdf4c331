"""Incremental silver: export files processed as they arrive, with stable dimensions."""

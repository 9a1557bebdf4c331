"""Operators for preparing training text: filtering, deduplication, masking, labelling and packing of documents."""

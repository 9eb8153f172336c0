"""Text preprocessing for language model training: filtering, deduplication, decontamination, archives and packing.

Nothing else in the library imports this package. See ``README.md`` in this directory for details on the operators.
"""

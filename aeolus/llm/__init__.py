"""Training-data jobs over text: filtering, near-duplicates, mixing, packing and search.

Each module holds one operator, which works on any DataFrame, and the job that
applies it to a stored table.
"""

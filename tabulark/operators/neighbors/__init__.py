"""Nearest-neighbour search over dense vectors, token sets and imputed rating vectors, without a full cross join.

All searches identify a row by a single `id` column, which may be a struct. They return `id`, `neighbor`, `distance` and
`rank_no`. Distances are rounded to nine decimals, ties go to the lower `neighbor`, and self-matches are excluded.
"""

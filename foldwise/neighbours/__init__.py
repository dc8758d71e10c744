"""Nearest-neighbour search over tables of vectors.

Each search takes *points*: distinct (``pattern``, ``label``) pairs with their ``features``, ``first_ids``
(the lowest ids of the rows they represent) and ``asks`` (whether the point is a query). It returns
the ``distance``, ``row_id`` and ``label`` of the nearest rows for each query ``pattern``.
"""

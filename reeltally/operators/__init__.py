"""Operators that take DataFrames and return DataFrames.

Shared schemas and terminology:

``movies``   movie_id, title, genres; one row per movie, genres delimited by ``|``
``ratings``  user_id, movie_id, rating, rated_at; all columns nullable, may contain duplicates
``stats``    the columns of ``movies``, then year, avg_rating, watches
``counts``   user_id, genre, watch_count

A *watch* is a rating row with a valid user id (greater than 0) for a movie in the catalog.

Most operators are lazy. Those that reuse an intermediate result materialize it eagerly in the
cluster's shared scratch directory; see ``sources.scratch``.
"""

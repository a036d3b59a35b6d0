"""cinerank: ratings analytics and collaborative-filtering recommendation on Spark.

Every public function takes and returns Spark DataFrames.  Column roles
(user, item, rating) are parameters with the defaults
``userId``, ``movieId`` and ``rating``.
"""

__version__ = "0.1.0"

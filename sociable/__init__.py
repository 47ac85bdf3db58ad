"""Social-graph analytics and friend recommendation on Spark DataFrames.

Subpackages:

* ``sources``: the social-network tables turned into clean vertex and edge tables;
* ``functions``: column expressions (line parsing, normalisation, hashing, escaping);
* ``operators``: graph operators (property graph, aggregation, ranking,
  community detection, link prediction, evaluation, ordering helpers);
* ``plans``: the queries and batch jobs, each a function of a session and a data folder;
* ``streaming``: Structured Streaming jobs over the trust events and friend lines.
"""

from sociable.operators.graph import Graph

__all__ = ["Graph"]

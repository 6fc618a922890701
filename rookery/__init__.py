"""rookery: Spark jobs for chess game archives and forum comment corpora.

Chess: PGN archives are split into games, keyed by content, validated and
flattened into warehouse tables (games by UTC day, moves and engine scores in
24 buckets on game id), with rejected games sent to a dead-letter output.
Text: comments are tokenized, lemmatized, hashed into 262,144 buckets and
scored by TF-IDF; embeddings are clustered with k-means.

Every job is a DataFrame -> DataFrame function so that batch and Structured
Streaming share the same transformations.
"""

__all__ = ["session", "schemas"]


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python UDFs run on
    executors that do not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()

"""edgeforge: DataFrame operators and batch jobs that turn identifier-keyed
biomedical dumps into gene, protein and disease node and edge tables."""

__version__ = "0.1.0"

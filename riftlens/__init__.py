"""riftlens: ranked-match analytics on Spark.

Turns ladder, player-profile and match documents of a five-a-side team game
into deduplicated, incrementally updated Parquet tables, and computes the
roster, champion rankings, event totals, ladder and match reports from them.
"""

__version__ = "0.1.0"

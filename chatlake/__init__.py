"""chatlake: chat archive and live chat feed analytics on Apache Spark.

The package turns captured chat pages (transcripts, message histories,
profiles, room pages) and frames of a room's live event feed into typed
tables, folds feed events into current message state, and computes the
statistics of the archive (top posters, phrase leaderboards, image
catalogue, link and thread structure) with DataFrames and Structured
Streaming.

Layout:

* ``chatlake.sources``   -- declared-schema readers and keyed, idempotent writers
* ``chatlake.functions`` -- column expressions and the small HTML helpers used in tasks
* ``chatlake.operators`` -- DataFrame-to-DataFrame jobs (extraction, stats, joins, graphs, events)
* ``chatlake.streaming`` -- Structured Streaming versions of the feed jobs
* ``chatlake.plans``     -- end-to-end jobs over a folder of tables, one per report or load
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

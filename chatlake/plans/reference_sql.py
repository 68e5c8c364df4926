"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each file in ``sql/`` is named for the query it computes and runs over the
input tables registered as views under their own names. ``{current}`` is
replaced by the current-version selection of the message store and
``{feed_events}`` by the typed events of the feed's frames (both fragments
live in ``sql/`` too); ``{message_state}`` stands for that query. A streaming job whose result equals a batch query
over the whole table shares that query's SQL. These are test oracles for
the Spark jobs, not part of any job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


FRAGMENTS = ("current_messages", "feed_events")

# Streaming jobs stated over the whole feed table, and the batch query they equal.
SAME_AS = {}


def _fragment(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().split("\n", 1)[1].strip()


def reference_sql() -> dict[str, str]:
    current, feed_events = _fragment("current_messages"), _fragment("feed_events")
    message_state = (SQL_DIR / "message_state.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem in FRAGMENTS:
            continue
        text = path.read_text().replace("{message_state}", message_state)
        out[path.stem] = text.replace("{current}", current).replace("{feed_events}", feed_events)
    for name, same in SAME_AS.items():
        out[name] = out[same]
    return out

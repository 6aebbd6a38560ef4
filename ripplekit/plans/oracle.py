"""Reference SQL for the jobs, as DuckDB queries over the same tables.

Each job ``name`` with a reference has ``<name>.sql`` beside its code; shared
steps (parsing raw lines, tokenising, finding bursts) live in their own
files and are prepended as common table expressions. The queries are brute
force on purpose (global ordered windows, full fan-outs): they state what a
job returns, not how it should run at scale.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent

# Shared steps each reference query builds on.
PRELUDES = {
    
    
    
    "error_rate_report": ["response_parsed"], "traffic_volume": ["response_parsed"],
    "ingest_access_log": ["access_parsed"], "hot_urls": ["access_parsed"],
    "page_flow": ["access_parsed"],
    "ingest_keyed_lines": ["keyed_parsed"], "event_time_count": ["keyed_parsed"],
    "short_window_count": ["keyed_parsed"], "watermarked_count": ["keyed_parsed"],
    "late_event_routing": ["keyed_parsed"], "late_window_updates": ["keyed_parsed"],
    "early_window_counts": ["keyed_parsed"], "event_time_followups": ["keyed_parsed"],
    "word_count": ["word_tokens"], "running_word_count": ["word_tokens"], "windowed_word_count": ["word_tokens"],
    "replicate_rows": ["word_tokens"],
    "consecutive_failures": ["failure_bursts"], "login_attack_report": ["failure_bursts"],
    "attack_campaigns": ["failure_bursts"],
}
_STEPS = {"behaviour_parsed", "keyed_parsed", "access_parsed", "response_parsed", "word_tokens", "failure_bursts"}


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str | None:
    """The complete DuckDB query for job ``name``, or None when it has none."""
    path = SQL_DIR / f"{name}.sql"
    if name in _STEPS or not path.exists():
        return None
    query = _strip_comments(path.read_text())
    steps = [f"{p} AS (\n{_strip_comments((SQL_DIR / f'{p}.sql').read_text())}\n)" for p in PRELUDES.get(name, [])]
    if not steps:
        return query
    if own := re.match(r"(?i)with\s+(recursive\s+)?", query):
        return own[0] + ",\n".join(steps) + ",\n" + query[own.end():]
    return "WITH " + ",\n".join(steps) + "\n" + query


def all_reference_sql() -> dict[str, str]:
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        sql = reference_sql(path.stem)
        if sql:
            out[path.stem] = sql
    return out

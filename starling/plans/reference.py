"""Reference SQL kept beside the jobs it describes.

Each ``sql/<name>.sql`` file states, in plain SQL over the delivered tables
(registered as views under their own names), what the job of that name
returns. The tests run it on DuckDB and compare the results with Spark's.
"""

from __future__ import annotations

from importlib import resources

# Jobs that must end in exactly the state another job reaches: a refresh
# resumed after a failure equals one that never stopped, and a stream that
# has taken in every file equals the batch job it replaces.
SAME_RESULT_AS = {
    "star_restart_after_failure": "star_refresh",
    "stream_raw_to_silver": "silver_enrich",
    "stream_extract_to_bronze": "extract_by_arrival_time",
}


def reference_sql(name: str) -> str:
    own = SAME_RESULT_AS.get(name, name)
    return resources.files("starling.plans").joinpath("sql", f"{own}.sql").read_text()


def reference_names() -> list[str]:
    folder = resources.files("starling.plans").joinpath("sql")
    names = {p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")}
    return sorted(names | {alias for alias, own in SAME_RESULT_AS.items() if own in names})

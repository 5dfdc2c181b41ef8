"""DuckDB SQL that states the result of the jobs whose output is fully fixed.

Each ``<job>.sql`` file beside the job code reads the input tables as views of
their own names.  Jobs that may choose among tied or repeated rows have none;
their tests check the rules instead.
"""

from importlib.resources import files

SQL_JOBS = (
    "driver_keys",
    "event_times",
    "layer_counts",
    "one_line_addresses",
    "plausible_pings",
    "users_all_snapshots",
    "users_latest_snapshot",
)


def reference_sql(job: str) -> str:
    return files("pinglake.plans").joinpath(f"{job}.sql").read_text()

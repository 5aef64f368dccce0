"""Reference SQL (DuckDB dialect) stating what each job returns.

`common.sql` holds shared definitions as one WITH block; each `<name>.sql`
holds the body for one job, appended to it. The landed tables are expected
as views under their own names. A body whose first line is SATELLITE_ONLY
stages the satellite network's tests instead of the ingest list.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem != "common")


SATELLITE_ONLY = "-- staged networks: the satellite network only"
_INGEST_STAGE = "stage_asns AS (\n  SELECT asn FROM ingest_list\n)"
_SATELLITE_STAGE = "stage_asns AS (\n  SELECT CAST(14593 AS BIGINT) AS asn\n)"


def reference_sql(name: str) -> str:
    body = (_DIR / f"{name}.sql").read_text()
    common = (_DIR / "common.sql").read_text()
    if body.startswith(SATELLITE_ONLY):
        common = common.replace(_INGEST_STAGE, _SATELLITE_STAGE)
    return common + "\n" + body


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in names()}

"""Release-catalog jobs over ``releases``, ``release_files`` and ``stored_objects``.

Jobs that need a target release default to the release a plain read would
serve (the newest usable release of the highest supported schema version).
Each ``*_SQL`` constant states in DuckDB SQL what its job returns with those
defaults.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.errors import DataNotAvailableError
from dugout.functions.tags import TAG_PATTERN
from dugout.operators import releases as ops
from dugout.sources import Catalog

GAME_SOURCE = "gamelevel"
SEASON_SOURCE = "seasonal"


def _catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog.folder(spark, root)


def served_release(catalog: Catalog, source: str) -> str:
    """The tag a plain read of ``source`` serves; an error when none is usable."""
    row = ops.resolve_latest(catalog.releases).where(F.col("source") == source).first()
    if row is None or row["tag"] is None:
        raise DataNotAvailableError(f"source {source!r} has no usable release")
    return row["tag"]


_SFX = f"coalesce(CAST(nullif(regexp_extract(tag, '{TAG_PATTERN}', 3), '') AS BIGINT), 1)"
_REL = f"rel AS (SELECT *, {_SFX} AS sfx FROM releases)"


def _target(source: str) -> str:
    return f"""t AS (
  SELECT * FROM rel WHERE source = '{source}' AND NOT withdrawn AND schema_version IN (1)
  ORDER BY schema_version DESC, built_at DESC, sfx DESC, tag DESC LIMIT 1
)"""


_STATUS = """status AS (
  SELECT f.*, CASE WHEN s.path IS NULL THEN 'missing'
    WHEN s.sha256 IS NULL OR lower(s.sha256) <> lower(f.sha256) OR s.bytes <> f.bytes THEN 'corrupt'
    WHEN s.columns IS NULL OR list_sort(list_distinct(s.columns)) <> list_sort(list_distinct(f.columns))
      THEN 'schema' END AS reason
  FROM release_files f LEFT JOIN stored_objects s ON f.path = s.path
)"""

_EARLIER = """(r.built_at < t.built_at OR (r.built_at = t.built_at AND (r.sfx < t.sfx OR (r.sfx = t.sfx AND r.tag < t.tag))))"""


def _served_sql(own_filter: str) -> str:
    """CTEs ``own`` (the target's requested rows) and ``served`` (served tag, reason, file) over ``t``."""
    return f"""own AS (
  SELECT st.* FROM status st, t WHERE st.tag = t.tag AND {own_filter}
), cand AS (
  SELECT st.table_name, st.partition, st.tag, st.path, st.written_at, r.version,
    row_number() OVER (PARTITION BY st.table_name, st.partition ORDER BY r.built_at DESC, r.sfx DESC, r.tag DESC) AS rn
  FROM status st JOIN rel r ON st.tag = r.tag, t
  WHERE r.source = t.source AND NOT r.withdrawn AND r.schema_version IN (1) AND st.reason IS NULL AND {_EARLIER}
), served AS (
  SELECT o.table_name, o.partition,
    CASE WHEN o.reason IS NULL THEN o.tag ELSE c.tag END AS served_tag, o.reason AS fallback_reason,
    CASE WHEN o.reason IS NULL THEN o.path ELSE c.path END AS path,
    CASE WHEN o.reason IS NULL THEN o.written_at ELSE c.written_at END AS written_at,
    CASE WHEN o.reason IS NULL THEN t.version ELSE c.version END AS version
  FROM own o CROSS JOIN t
  LEFT JOIN cand c ON c.table_name = o.table_name AND c.partition IS NOT DISTINCT FROM o.partition AND c.rn = 1
)"""


def release_history(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """One row per published release with version, schema version, build time (UTC text) and withdrawal."""
    return ops.release_history(_catalog(spark, root).releases, source)


RELEASE_HISTORY_SQL = """
SELECT source, tag, version, schema_version, strftime(built_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS built_at,
  withdrawn FROM releases
"""


def resolve_latest_snapshot(spark: SparkSession, root: str, supported: Any = (1,), strict: bool = False) -> DataFrame:
    """Per source, the release a plain read serves and whether it is also the newest one.

    Warns where it isn't; with ``strict`` that is an error.
    """
    resolved = ops.resolve_latest(_catalog(spark, root).releases, supported)
    ops.warn_if_not_latest(resolved, strict=strict)
    return resolved


RESOLVE_LATEST_SNAPSHOT_SQL = f"""
WITH {_REL},
served AS (
  SELECT source, tag, schema_version, row_number() OVER (PARTITION BY source
    ORDER BY schema_version DESC, built_at DESC, sfx DESC, tag DESC) AS rn
  FROM rel WHERE NOT withdrawn AND schema_version IN (1)
), newest AS (
  SELECT source, tag, row_number() OVER (PARTITION BY source ORDER BY built_at DESC, sfx DESC, tag DESC) AS rn
  FROM rel WHERE NOT withdrawn
)
SELECT s.source, v.tag, v.schema_version, CASE WHEN v.tag IS NOT NULL THEN v.tag = n.tag END AS is_latest
FROM (SELECT DISTINCT source FROM releases) s
LEFT JOIN served v ON v.source = s.source AND v.rn = 1
LEFT JOIN newest n ON n.source = s.source AND n.rn = 1
"""


def resolve_pinned_snapshot(spark: SparkSession, root: str, supported: Any = (1,)) -> DataFrame:
    """Every date, version and full-tag pin of each source resolved to the release it serves, with its status."""
    return ops.resolve_pins(_catalog(spark, root).releases, supported)


RESOLVE_PINNED_SNAPSHOT_SQL = f"""
WITH {_REL},
pins AS (
  SELECT DISTINCT source, 'date' AS kind, regexp_extract(tag, '{TAG_PATTERN}', 2) AS pin FROM rel
  WHERE regexp_extract(tag, '{TAG_PATTERN}', 2) <> ''
), dates AS (
  SELECT p.source, p.kind, p.pin, r.tag, r.schema_version, r.withdrawn
  FROM pins p LEFT JOIN rel r ON r.source = p.source AND r.tag = p.source || '-' || p.pin
), vbest AS (
  SELECT source, version, tag, schema_version, withdrawn,
    row_number() OVER (PARTITION BY source, version ORDER BY built_at DESC, sfx DESC, tag DESC) AS rn
  FROM rel WHERE NOT withdrawn
), versions AS (
  SELECT v.source, 'version' AS kind, v.version AS pin, b.tag, b.schema_version, b.withdrawn
  FROM (SELECT DISTINCT source, version FROM rel) v
  LEFT JOIN vbest b ON b.source = v.source AND b.version = v.version AND b.rn = 1
), tags AS (SELECT DISTINCT source, 'tag' AS kind, tag AS pin, tag, schema_version, withdrawn FROM rel),
a AS (SELECT * FROM dates UNION ALL SELECT * FROM versions UNION ALL SELECT * FROM tags)
SELECT source, kind, pin, tag, CASE WHEN tag IS NULL THEN 'none' WHEN schema_version NOT IN (1) THEN 'incompatible'
  WHEN withdrawn THEN 'withdrawn' ELSE 'ok' END AS status FROM a
"""


def checksum_audit(spark: SparkSession, root: str, tags: Any = None) -> DataFrame:
    """Every catalogued file of the chosen releases (default all): ok, missing or corrupt."""
    c = _catalog(spark, root)
    return ops.checksum_audit(c.files, c.stored, tags)


CHECKSUM_AUDIT_SQL = """
WITH p AS (
  SELECT path, count(DISTINCT tag) AS releases, min({'sha256': sha256, 'bytes': bytes}) AS c FROM release_files
  GROUP BY path
)
SELECT p.path, CASE WHEN s.path IS NULL THEN 'missing'
  WHEN s.sha256 IS NOT NULL AND lower(s.sha256) = lower(p.c.sha256) AND s.bytes = p.c.bytes THEN 'ok'
  ELSE 'corrupt' END AS status, p.releases
FROM p LEFT JOIN stored_objects s ON s.path = p.path
"""


def schema_audit(spark: SparkSession, root: str) -> DataFrame:
    """Missing, extra and retyped columns of each stored file against its declared schema."""
    c = _catalog(spark, root)
    return ops.schema_audit(c.files, c.stored)


SCHEMA_AUDIT_SQL = """
WITH f AS (SELECT DISTINCT path, columns FROM release_files WHERE path IN (SELECT path FROM stored_objects)),
d AS (SELECT DISTINCT path, c.name AS column_name, c.type AS declared_type FROM (
  SELECT path, unnest(columns) AS c FROM f)),
r AS (SELECT path, columns FROM stored_objects WHERE columns IS NOT NULL AND path IN (SELECT path FROM f)),
s AS (SELECT DISTINCT path, c.name AS column_name, c.type AS stored_type FROM (SELECT path, unnest(columns) AS c FROM r)),
j AS (
  SELECT coalesce(d.path, s.path) AS path, coalesce(d.column_name, s.column_name) AS column_name, declared_type,
    stored_type FROM d FULL OUTER JOIN s ON d.path = s.path AND d.column_name = s.column_name
), k AS (
  SELECT path, column_name, CASE WHEN stored_type IS NULL THEN 'missing' WHEN declared_type IS NULL THEN 'extra'
    WHEN declared_type <> stored_type THEN 'retyped' END AS kind, declared_type, stored_type
  FROM j WHERE path IN (SELECT path FROM r)
)
SELECT * FROM k WHERE kind IS NOT NULL
UNION ALL
SELECT path, NULL, 'unreadable', NULL, NULL FROM stored_objects WHERE columns IS NULL AND path IN (SELECT path FROM f)
"""


def table_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Tables of each release with key, season column, partitioning, total rows and year range."""
    return ops.table_catalog(_catalog(spark, root).files)


TABLE_CATALOG_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY tag, table_name ORDER BY partition IS NULL,
    TRY_CAST(trim(partition) AS BIGINT), partition) AS rn FROM release_files
)
SELECT any_value(source) AS source, tag, table_name, any_value(CASE WHEN rn = 1 THEN primary_key END) AS primary_key,
  any_value(CASE WHEN rn = 1 THEN season_column END) AS season_column, count(partition) > 0 AS partitioned,
  count(DISTINCT partition) AS partitions, CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows, min(min_year) AS min_year,
  max(max_year) AS max_year, CAST(any_value(CASE WHEN rn = 1 THEN len(columns) END) AS INTEGER) AS n_columns
FROM r GROUP BY tag, table_name
"""


def season_coverage_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Seasons each partitioned table of each release covers, as runs such as '1998-2003, 2005'."""
    return ops.season_coverage(_catalog(spark, root).files)


SEASON_COVERAGE_RANGES_SQL = """
WITH p AS (SELECT DISTINCT tag, table_name, trim(partition) AS p FROM release_files WHERE partition IS NOT NULL),
g AS (
  SELECT tag, table_name, bool_and(regexp_full_match(p, '-?[0-9]+')) AS all_int, count(*) AS n_partitions,
    string_agg(p, ', ' ORDER BY p) AS as_text FROM p GROUP BY tag, table_name
), i AS (
  SELECT tag, table_name, CAST(p AS BIGINT) AS v,
    CAST(p AS BIGINT) - row_number() OVER (PARTITION BY tag, table_name ORDER BY CAST(p AS BIGINT)) AS isl
  FROM p WHERE regexp_full_match(p, '-?[0-9]+')
), r AS (SELECT tag, table_name, min(v) lo, max(v) hi FROM i GROUP BY tag, table_name, isl),
t AS (
  SELECT tag, table_name, string_agg(CASE WHEN hi - lo >= 2 THEN lo || '-' || hi WHEN hi = lo + 1 THEN lo || ', ' || hi
    ELSE CAST(lo AS VARCHAR) END, ', ' ORDER BY lo) AS as_runs FROM r GROUP BY tag, table_name
)
SELECT g.tag, g.table_name, CASE WHEN g.all_int THEN t.as_runs ELSE g.as_text END AS coverage, g.n_partitions
FROM g LEFT JOIN t ON t.tag = g.tag AND t.table_name = g.table_name
"""


def storage_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and partitions present in storage per source, release and table."""
    c = _catalog(spark, root)
    return ops.storage_inventory(c.files, c.stored)


STORAGE_INVENTORY_SQL = """
WITH p AS (SELECT f.source, f.tag, f.table_name, f.partition, f.path, s.bytes AS b FROM release_files f
  JOIN stored_objects s ON s.path = f.path),
b AS (SELECT source, tag, table_name, CAST(sum(b) AS BIGINT) AS bytes
  FROM (SELECT DISTINCT source, tag, table_name, path, b FROM p) GROUP BY ALL),
c AS (SELECT source, tag, table_name, CASE WHEN count(partition) > 0 THEN count(DISTINCT partition) END AS partitions
  FROM p GROUP BY ALL)
SELECT b.source, b.tag, b.table_name, b.bytes, c.partitions FROM b JOIN c USING (source, tag, table_name)
"""


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per source, the newest complete local release against the newest published one."""
    c = _catalog(spark, root)
    return ops.source_freshness(c.releases, c.files, c.stored)


SOURCE_FRESHNESS_SQL = f"""
WITH {_REL},
g AS (
  SELECT f.tag, bool_and(s.path IS NOT NULL AND s.sha256 IS NOT NULL AND lower(s.sha256) = lower(f.sha256)
    AND s.bytes = f.bytes) AS complete
  FROM release_files f LEFT JOIN stored_objects s ON s.path = f.path GROUP BY f.tag
), l AS (
  SELECT r.source, r.tag, row_number() OVER (PARTITION BY r.source ORDER BY r.built_at DESC, r.sfx DESC, r.tag DESC) rn
  FROM rel r JOIN g ON g.tag = r.tag WHERE g.complete
), n AS (
  SELECT source, tag, built_at, row_number() OVER (PARTITION BY source ORDER BY built_at DESC, sfx DESC, tag DESC) rn
  FROM rel WHERE NOT withdrawn
)
SELECT s.source, l.tag AS local, n.tag AS latest, n.built_at AS released, coalesce(l.tag = n.tag, false) AS up_to_date
FROM (SELECT DISTINCT source FROM releases) s LEFT JOIN l ON l.source = s.source AND l.rn = 1
LEFT JOIN n ON n.source = s.source AND n.rn = 1
"""


def release_diff(spark: SparkSession, root: str, old_tag: str | None = None, new_tag: str | None = None) -> DataFrame:
    """Compare two releases (default: the two newest game-level releases) by table and partition."""
    c = _catalog(spark, root)
    if old_tag is None or new_tag is None:
        old_tag, new_tag = ops.newest_tags(c.releases, GAME_SOURCE, 2)
    return ops.release_diff(c.files, old_tag, new_tag)


RELEASE_DIFF_SQL = f"""
WITH {_REL},
n AS (SELECT tag, row_number() OVER (ORDER BY built_at DESC, sfx DESC, tag DESC) rn FROM rel
  WHERE source = '{GAME_SOURCE}'),
a AS (SELECT * FROM release_files WHERE tag = (SELECT tag FROM n WHERE rn = 2)),
b AS (SELECT * FROM release_files WHERE tag = (SELECT tag FROM n WHERE rn = 1))
SELECT coalesce(a.table_name, b.table_name) AS table_name, CASE WHEN a.table_name IS NOT NULL THEN a.partition
  ELSE b.partition END AS partition,
  CASE WHEN a.table_name IS NULL THEN 'added' WHEN b.table_name IS NULL THEN 'removed'
    WHEN a.fingerprint = b.fingerprint THEN 'unchanged' ELSE 'changed' END AS change,
  a.rows AS rows_old, b.rows AS rows_new, coalesce(b.rows, 0) - coalesce(a.rows, 0) AS row_delta,
  coalesce(a.table_name IS NOT NULL AND b.table_name IS NOT NULL AND a.path = b.path, false) AS same_path
FROM a FULL OUTER JOIN b ON a.table_name = b.table_name AND a.partition IS NOT DISTINCT FROM b.partition
"""


def last_good_table_read(spark: SparkSession, root: str, tag: str | None = None, strict: bool = False) -> DataFrame:
    """Per whole-file table of a release (default: the served season-level release), the release served."""
    c = _catalog(spark, root)
    tag = tag or served_release(c, SEASON_SOURCE)
    return ops.last_good_tables(c.releases, c.files, c.stored, tag, strict=strict)


LAST_GOOD_TABLE_READ_SQL = f"""
WITH {_REL}, {_target(SEASON_SOURCE)}, {_STATUS}, {_served_sql("st.partition IS NULL")}
SELECT table_name, served_tag, fallback_reason FROM served
"""


def last_good_partition_read(spark: SparkSession, root: str, tag: str | None = None, table: str = "plays",
                             seasons: Any = None, strict: bool = False) -> DataFrame:
    """Per season of a partitioned table (default: plays of the served game-level release), the release served."""
    c = _catalog(spark, root)
    tag = tag or served_release(c, GAME_SOURCE)
    return ops.last_good_partitions(c.releases, c.files, c.stored, tag, table, seasons, strict=strict)


LAST_GOOD_PARTITION_READ_SQL = f"""
WITH {_REL}, {_target(GAME_SOURCE)}, {_STATUS},
{_served_sql("st.table_name = 'plays' AND st.partition IS NOT NULL")}
SELECT table_name, partition, served_tag, fallback_reason FROM served
"""


def read_with_provenance(spark: SparkSession, root: str, tag: str | None = None, table: str = "people",
                         strict: bool = False) -> DataFrame:
    """Lineage of one whole-file table read (default: people of the served season-level release)."""
    c = _catalog(spark, root)
    tag = tag or served_release(c, SEASON_SOURCE)
    return ops.table_provenance(c.releases, c.files, c.stored, tag, table, strict=strict)


READ_WITH_PROVENANCE_SQL = f"""
WITH {_REL}, {_target(SEASON_SOURCE)}, {_STATUS},
{_served_sql("st.table_name = 'people' AND st.partition IS NULL")}
SELECT r.source, s.table_name, s.served_tag AS tag, s.version, s.path, s.written_at AS fetched_at, s.fallback_reason,
  r.license, r.attribution
FROM served s JOIN releases r ON r.tag = s.served_tag
"""


def partition_provenance_rollup(spark: SparkSession, root: str, tag: str | None = None, table: str = "fielding",
                                seasons: Any = None, strict: bool = False) -> DataFrame:
    """One lineage record for a partitioned read (default: every season of fielding, ascending)."""
    c = _catalog(spark, root)
    tag = tag or served_release(c, GAME_SOURCE)
    return ops.partition_provenance(c.releases, c.files, c.stored, tag, table, seasons, strict=strict)


PARTITION_PROVENANCE_ROLLUP_SQL = f"""
WITH {_REL}, {_target(GAME_SOURCE)}, {_STATUS},
{_served_sql("st.table_name = 'fielding' AND st.partition IS NOT NULL")},
o AS (SELECT *, row_number() OVER (ORDER BY TRY_CAST(trim(partition) AS BIGINT), partition) AS ord FROM served)
SELECT t.source, 'fielding' AS table_name, arg_max(o.version, TRY_CAST(o.version AS BIGINT)) AS version,
  min(o.written_at) AS fetched_at, arg_min(o.fallback_reason, CASE WHEN o.fallback_reason IS NOT NULL THEN o.ord END)
    AS fallback_reason,
  regexp_extract(arg_min(o.path, o.ord), '^(.*)/[^/]*$', 1) AS path_prefix, any_value(t.license) AS license,
  any_value(t.attribution) AS attribution,
  list({{'partition': o.partition, 'tag': o.served_tag, 'version': o.version, 'path': o.path,
    'fallback_reason': o.fallback_reason}} ORDER BY o.ord) AS partitions
FROM o CROSS JOIN t GROUP BY t.source
"""


def incremental_sync(spark: SparkSession, root: str, tag: str | None = None, tables: Any = None,
                     seasons: Any = None) -> DataFrame:
    """Objects of a release (default: the served game-level release) still to transfer: missing or corrupt."""
    c = _catalog(spark, root)
    tag = tag or served_release(c, GAME_SOURCE)
    return ops.sync_plan(c.files, c.stored, tag, tables, seasons)


INCREMENTAL_SYNC_SQL = f"""
WITH {_REL}, {_target(GAME_SOURCE)},
p AS (
  SELECT path, min({{'sha256': sha256, 'bytes': bytes}}) AS c FROM release_files WHERE tag = (SELECT tag FROM t)
  GROUP BY path
)
SELECT p.path, CASE WHEN s.path IS NULL THEN 'missing' ELSE 'corrupt' END AS reason, p.c.bytes AS bytes
FROM p LEFT JOIN stored_objects s ON s.path = p.path
WHERE NOT (s.path IS NOT NULL AND s.sha256 IS NOT NULL AND lower(s.sha256) = lower(p.c.sha256) AND s.bytes = p.c.bytes)
"""


def retention_sweep(spark: SparkSession, root: str, drop: Any = None) -> DataFrame:
    """Stored objects a sweep would delete when releases are dropped (default: the withdrawn ones).

    A dry run: nothing is deleted.
    """
    c = _catalog(spark, root)
    if drop is None:
        # Bounded: the catalog's withdrawn release tags.
        drop = [r[0] for r in c.releases.where(F.col("withdrawn")).select("tag").collect()]
    return ops.retention_plan(c.releases, c.files, c.stored, drop)


RETENTION_SWEEP_SQL = """
WITH kept AS (SELECT tag FROM releases WHERE NOT withdrawn),
kp AS (SELECT DISTINCT path FROM release_files WHERE tag IN (SELECT tag FROM kept)),
ap AS (SELECT DISTINCT path FROM release_files WHERE path IS NOT NULL)
SELECT s.path, CASE WHEN s.path IN (SELECT path FROM ap) THEN 'dropped' ELSE 'orphan' END AS reason, s.bytes
FROM stored_objects s WHERE s.path NOT IN (SELECT path FROM kp)
"""

"""Release catalog operators: history, resolution, audits, fallback, lineage,
coverage, inventory, freshness, diffs, sync plans and retention.

They run over the three catalog DataFrames (``releases``, ``release_files``,
``stored_objects``) for any number of sources, releases and files. Joins are
keyed by path or by (table, partition); only small, bounded results (file
lists, findings, warnings) are ever collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.errors import DataNotAvailableError, warn_or_raise
from dugout.functions.seasons import coverage_runs, describe_runs
from dugout.functions.tags import newest_order, tag_date, tag_suffix

SUPPORTED_SCHEMAS = (1,)


def utc_text(ts: Column, spark_tz: str) -> Column:
    """A timestamp as UTC text ``yyyy-mm-ddThh:mm:ssZ`` whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(ts, spark_tz), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def release_history(releases: DataFrame, source: str | None = None) -> DataFrame:
    """One row per release of the chosen source (all when None), build time as UTC text."""
    tz = releases.sparkSession.conf.get("spark.sql.session.timeZone")
    df = releases if source is None else releases.where(F.col("source") == source)
    return df.select("source", "tag", "version", "schema_version", utc_text(F.col("built_at"), tz).alias("built_at"),
                     "withdrawn")


# ---------------------------------------------------------------- resolution


def resolve_latest(releases: DataFrame, supported: Iterable[int] = SUPPORTED_SCHEMAS) -> DataFrame:
    """Per source, the release a plain read serves and whether it is the newest one.

    The newest non-withdrawn release of the highest supported schema version,
    newest meaning greatest build time, then numeric tag suffix.
    """
    supported = [int(s) for s in supported]
    live = releases.where(~F.col("withdrawn"))
    order = newest_order()
    newest_any = live.groupBy("source").agg(F.max_by("tag", order).alias("_newest"))
    served = (
        live.where(F.col("schema_version").isin(supported))
        .groupBy("source")
        .agg(F.max_by(F.struct("tag", "schema_version"), F.struct(F.col("schema_version"), order)).alias("r"))
    )
    sources = releases.select("source").distinct()
    out = sources.join(served, "source", "left").join(newest_any, "source", "left")
    return out.select(
        "source",
        F.col("r.tag").alias("tag"),
        F.col("r.schema_version").alias("schema_version"),
        F.when(F.col("r.tag").isNotNull(), F.col("r.tag") == F.col("_newest")).alias("is_latest"),
    )


def warn_if_not_latest(resolved: DataFrame, *, strict: bool = False) -> None:
    """Warn (or raise in strict mode) naming every source not served its newest release."""
    stale = [r["source"] for r in resolved.where(F.col("is_latest") == F.lit(False)).select("source").collect()]
    if stale:
        warn_or_raise(f"serving an older release than the newest published for: {', '.join(sorted(stale))}",
                      strict=strict)


def resolve_pins(releases: DataFrame, supported: Iterable[int] = SUPPORTED_SCHEMAS) -> DataFrame:
    """Every pin a reader may pass (date, upstream version, full tag), resolved to the release served."""
    supported = [int(s) for s in supported]
    r = releases.select("source", "tag", "version", "schema_version", "built_at", "withdrawn")
    dates = r.select("source", F.lit("date").alias("kind"), tag_date(F.col("tag")).alias("pin")).where(
        F.col("pin").isNotNull()
    ).distinct()
    date_hit = r.select("source", F.col("tag").alias("_t"), "schema_version", "withdrawn")
    date_res = dates.join(
        date_hit, (dates["source"] == date_hit["source"]) & (F.concat(dates["source"], F.lit("-"), dates["pin"]) == date_hit["_t"]),
        "left",
    ).select(dates["source"], "kind", "pin", F.col("_t").alias("tag"), "schema_version", "withdrawn")

    versions = r.select("source", F.lit("version").alias("kind"), F.col("version").alias("pin")).distinct()
    best = (
        r.where(~F.col("withdrawn"))
        .groupBy("source", "version")
        .agg(F.max_by(F.struct("tag", "schema_version", "withdrawn"), newest_order()).alias("b"))
    )
    ver_res = versions.join(best, (versions["source"] == best["source"]) & (versions["pin"] == best["version"]), "left")
    ver_res = ver_res.select(versions["source"], "kind", "pin", F.col("b.tag").alias("tag"),
                             F.col("b.schema_version").alias("schema_version"), F.col("b.withdrawn").alias("withdrawn"))

    tags = r.select("source", F.lit("tag").alias("kind"), F.col("tag").alias("pin"), "tag", "schema_version",
                    "withdrawn").distinct()
    allpins = date_res.unionByName(ver_res).unionByName(tags)
    status = (
        F.when(F.col("tag").isNull(), "none")
        .when(~F.col("schema_version").isin(supported), "incompatible")
        .when(F.col("withdrawn"), "withdrawn")
        .otherwise("ok")
    )
    return allpins.select("source", "kind", "pin", "tag", status.alias("status"))


# ---------------------------------------------------------------- file health


def _col_set(c: Column) -> Column:
    return F.array_sort(F.array_distinct(c))


def file_status(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Catalog rows with ``reason``: null when good, else 'missing', 'corrupt' or 'schema'.

    Good means the stored object exists with the catalog's checksum (hex, any
    case) and size, and its columns equal the declared columns as a set of
    (name, type) pairs. Reasons are judged in that order.
    """
    s = stored.select(F.col("path").alias("_sp"), F.col("bytes").alias("_sb"), F.col("sha256").alias("_ss"),
                      F.col("columns").alias("_sc"))
    j = files.join(s, files["path"] == s["_sp"], "left")
    reason = (
        F.when(F.col("_sp").isNull(), "missing")
        .when(F.col("_ss").isNull() | (F.lower(F.col("_ss")) != F.lower(F.col("sha256")))
              | (F.col("_sb") != F.col("bytes")), "corrupt")
        # Most lists are equal as they stand; only the others are sorted.
        .when(F.col("_sc").isNull() | F.when(F.col("_sc") == F.col("columns"), False).otherwise(
            _col_set(F.col("_sc")) != _col_set(F.col("columns"))), "schema")
    )
    return j.select(*files.columns, reason.alias("reason"))


def checksum_audit(files: DataFrame, stored: DataFrame, tags: Iterable[str] | None = None) -> DataFrame:
    """Every catalogued path of the chosen releases: 'ok', 'missing' or 'corrupt', with its release count."""
    f = files if tags is None else files.where(F.col("tag").isin(list(tags)))
    per_path = f.groupBy("path").agg(
        F.count_distinct("tag").alias("releases"), F.min(F.struct("sha256", "bytes")).alias("c")
    )
    s = stored.select(F.col("path").alias("_sp"), F.col("bytes").alias("_sb"), F.col("sha256").alias("_ss"))
    j = per_path.join(s, per_path["path"] == s["_sp"], "left")
    status = (
        F.when(F.col("_sp").isNull(), "missing")
        .when(F.col("_ss").isNotNull() & (F.lower(F.col("_ss")) == F.lower(F.col("c.sha256")))
              & (F.col("_sb") == F.col("c.bytes")), "ok")
        .otherwise("corrupt")
    )
    return j.select("path", status.alias("status"), "releases")


def schema_audit(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Missing, extra and retyped columns of each stored file against its declared schemas."""
    present = stored.select(F.col("path"), F.col("columns").alias("_sc"))
    # Releases may declare different columns for one file: each declared set is compared on its own.
    declared_rows = files.select("path", "columns", F.xxhash64(_col_set(F.col("columns"))).alias("_set")).dropDuplicates(
        ["path", "_set"]).join(present.select("path"), "path", "left_semi")
    declared = declared_rows.select("path", "_set", F.inline("columns")).select(
        "path", "_set", F.col("name").alias("column_name"), F.col("type").alias("declared_type")
    ).distinct()
    readable = present.where(F.col("_sc").isNotNull()).join(declared_rows.select("path", "_set"), "path")
    found = readable.select("path", "_set", F.inline("_sc")).select(
        "path", "_set", F.col("name").alias("column_name"), F.col("type").alias("stored_type")
    ).distinct()
    j = declared.join(found, ["path", "_set", "column_name"], "full_outer")
    j = j.join(readable.select("path"), "path", "left_semi")
    kind = (
        F.when(F.col("stored_type").isNull(), "missing")
        .when(F.col("declared_type").isNull(), "extra")
        .when(F.col("declared_type") != F.col("stored_type"), "retyped")
    )
    findings = j.select("path", "column_name", kind.alias("kind"), "declared_type", "stored_type").where(
        F.col("kind").isNotNull()
    ).distinct()
    unreadable = present.where(F.col("_sc").isNull()).join(declared_rows.select("path").distinct(), "path", "left_semi")
    unreadable = unreadable.select(
        "path", F.lit(None).cast("string").alias("column_name"), F.lit("unreadable").alias("kind"),
        F.lit(None).cast("string").alias("declared_type"), F.lit(None).cast("string").alias("stored_type"),
    )
    return findings.unionByName(unreadable)


# ---------------------------------------------------------------- fallback


def _release_row(releases: DataFrame, tag: str) -> Any:
    row = releases.where(F.col("tag") == tag).select("source", "built_at", "tag", "version", "license",
                                                     "attribution", "schema_version", "withdrawn").first()
    if row is None:
        raise DataNotAvailableError(f"release {tag!r} is not in the catalog")
    return row


def partition_status(files: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per release, table and partition: whether all its files are good, and its files.

    A partition may be written as several files; it is good only if every
    file is. ``reason`` is the first failing check over its files ('missing'
    before 'corrupt' before 'schema'); ``paths`` lists its files in path order.
    """
    rank = F.when(F.col("reason") == "missing", 1).when(F.col("reason") == "corrupt", 2).when(
        F.col("reason") == "schema", 3)
    return file_status(files, stored).groupBy("tag", "table_name", "partition").agg(
        F.min_by("reason", rank).alias("reason"),
        F.sort_array(F.collect_list("path")).alias("paths"),
        F.min("written_at").alias("written_at"),
    )


def served_files(releases: DataFrame, files: DataFrame, stored: DataFrame, tag: str, targets: DataFrame,
                 supported: Iterable[int] = SUPPORTED_SCHEMAS) -> DataFrame:
    """For each requested (table_name, partition) of release ``tag``, the files actually served.

    ``targets`` holds the requested ``table_name, partition`` pairs (partition
    null for whole-file tables). A pair is served from ``tag`` when all of that
    release's files for it are good; otherwise, as a whole, from the newest
    earlier release of the same source (build time, then numeric suffix) that
    is not withdrawn, has a supported schema and holds good files for the
    pair. Returns the pairs with ``served_tag`` (null if none),
    ``fallback_reason``, the served ``paths`` (and the first as ``path``),
    their earliest ``written_at`` and the serving release's ``version``.
    """
    supported = [int(s) for s in supported]
    target = _release_row(releases, tag)
    status = partition_status(files.where(F.col("source") == target["source"]), stored)
    wanted = targets.select(F.col("table_name").alias("_tt"), F.col("partition").alias("_tp")).distinct()

    own = status.where(F.col("tag") == tag).select(
        "table_name", "partition", F.col("reason").alias("fallback"), F.col("paths").alias("_own_paths"),
        F.col("written_at").alias("_own_written"),
    )
    rel = releases.select("tag", "built_at", "version", "withdrawn", "schema_version")
    t_order = F.struct(F.lit(target["built_at"]).alias("b"), tag_suffix(F.lit(tag)).alias("s"),
                       F.lit(tag).alias("t"))
    earlier = rel.where(
        ~F.col("withdrawn") & F.col("schema_version").isin(supported) & (newest_order() < t_order)
    )
    cands = (
        status.where(F.col("reason").isNull())
        .join(earlier, "tag")
        .join(wanted, (F.col("table_name") == F.col("_tt")) & F.col("partition").eqNullSafe(F.col("_tp")),
              "left_semi")
        .groupBy("table_name", "partition")
        .agg(F.max_by(F.struct("tag", "paths", "written_at", "version"), newest_order()).alias("fb"))
    )
    t = targets.alias("q")
    j = t.join(own.alias("o"), (F.col("q.table_name") == F.col("o.table_name"))
               & F.col("q.partition").eqNullSafe(F.col("o.partition")), "left")
    j = j.join(cands.alias("c"), (F.col("q.table_name") == F.col("c.table_name"))
               & F.col("q.partition").eqNullSafe(F.col("c.partition")), "left")
    own_good = F.col("o.table_name").isNotNull() & F.col("fallback").isNull()
    paths = F.when(own_good, F.col("_own_paths")).otherwise(F.col("fb.paths"))
    return j.select(
        F.col("q.table_name").alias("table_name"),
        F.col("q.partition").alias("partition"),
        F.when(own_good, F.lit(tag)).otherwise(F.col("fb.tag")).alias("served_tag"),
        F.when(F.col("o.table_name").isNull(), F.lit("missing")).otherwise(F.col("fallback")).alias("fallback_reason"),
        paths.alias("paths"),
        paths[0].alias("path"),
        F.when(own_good, F.col("_own_written")).otherwise(F.col("fb.written_at")).alias("written_at"),
        F.when(own_good, F.lit(target["version"])).otherwise(F.col("fb.version")).alias("version"),
    )


def _warn_fallbacks(served: DataFrame, what: str, label: Column, strict: bool) -> None:
    # Bounded: one short name per requested table or partition.
    rows = served.where(F.col("fallback_reason").isNotNull()).select(label, F.col("served_tag").isNull()).collect()
    fell, lost = (sorted(r[0] for r in rows if r[1] == unserved) for unserved in (False, True))
    said = [f"serving older copies of {what}: {', '.join(fell)}"] * bool(fell)
    said += [f"no release has a good copy of {what}: {', '.join(lost)}"] * bool(lost)
    if said:
        warn_or_raise("; ".join(said), strict=strict)


def last_good_tables(releases: DataFrame, files: DataFrame, stored: DataFrame, tag: str, *, strict: bool = False,
                     warn: bool = True) -> DataFrame:
    """Per whole-file table of release ``tag``, the release served and why it fell back."""
    targets = files.where((F.col("tag") == tag) & F.col("partition").isNull()).select("table_name", "partition").distinct()
    # One row per table of the release: small, and used by the warning and the result.
    served = served_files(releases, files, stored, tag, targets).select(
        "table_name", "served_tag", "fallback_reason").persist()
    if warn:
        _warn_fallbacks(served, "tables", F.col("table_name"), strict)
    return served


def published_partitions(files: DataFrame, tag: str, table: str) -> list[str]:
    """Partitions that release ``tag`` publishes for ``table`` (bounded: one per season)."""
    rows = files.where((F.col("tag") == tag) & (F.col("table_name") == table) & F.col("partition").isNotNull())
    return sorted({r[0] for r in rows.select("partition").distinct().collect()})


def requested_partitions(files: DataFrame, tag: str, table: str, seasons: Any = None) -> list[str]:
    """Requested seasons as the release's partition texts, in request order, repeats collapsed."""
    published = published_partitions(files, tag, table)
    by_text = {p.strip(): p for p in published}
    if seasons is None:
        return sorted(published, key=lambda p: (int(p) if p.strip().lstrip("-").isdigit() else 0, p))
    vals = [seasons] if isinstance(seasons, (str, int)) else list(seasons)
    out: list[str] = []
    missing = []
    for s in vals:
        if isinstance(s, bool) or isinstance(s, float):
            raise TypeError(f"season {s!r} must be an integer or integer text")
        text = str(s).strip()
        if text not in by_text:
            missing.append(text)
        elif by_text[text] not in out:
            out.append(by_text[text])
    if missing:
        raise DataNotAvailableError(
            f"{table} in {tag}: season(s) {', '.join(missing)} not published; published: {describe_runs(published)}"
        )
    return out


def last_good_partitions(releases: DataFrame, files: DataFrame, stored: DataFrame, tag: str, table: str,
                         seasons: Any = None, *, strict: bool = False, warn: bool = True) -> DataFrame:
    """Per requested season partition of ``table`` in ``tag``, the release served and why."""
    spark = files.sparkSession
    parts = requested_partitions(files, tag, table, seasons)
    targets = spark.createDataFrame([(table, p, i) for i, p in enumerate(parts)],
                                    "table_name string, partition string, ordinal int")
    # One row per requested season: small, and used by the warning and the result.
    served = served_files(releases, files, stored, tag, targets).select(
        "table_name", "partition", "served_tag", "fallback_reason").persist()
    if warn:
        _warn_fallbacks(served, f"{table} seasons", F.col("partition"), strict)
    return served


def table_provenance(releases: DataFrame, files: DataFrame, stored: DataFrame, tag: str, table: str,
                     *, strict: bool = False) -> DataFrame:
    """Lineage of one whole-file table read: source, served release and version, file, license."""
    spark = files.sparkSession
    targets = spark.createDataFrame([(table, None)], "table_name string, partition string")
    served = served_files(releases, files, stored, tag, targets).persist()
    row = served.first()
    if row is None or row["served_tag"] is None:
        raise DataNotAvailableError(f"no good copy of {table!r} exists in {tag!r} or any earlier usable release")
    if row["fallback_reason"] is not None:
        warn_or_raise(f"serving {table} from {row['served_tag']} ({row['fallback_reason']} in {tag})", strict=strict)
    rel = releases.select(F.col("tag").alias("served_tag"), "source", "license", "attribution")
    return served.join(rel, "served_tag").select(
        "source", "table_name", F.col("served_tag").alias("tag"), "version", "path",
        F.col("written_at").alias("fetched_at"), "fallback_reason", "license", "attribution",
    )


PARTITION_PROVENANCE_DDL = ("source string, table_name string, version string, fetched_at timestamp, "
                            "fallback_reason string, path_prefix string, license string, attribution string, "
                            "partitions array<struct<partition:string,tag:string,version:string,path:string,"
                            "fallback_reason:string>>")


def partition_provenance(releases: DataFrame, files: DataFrame, stored: DataFrame, tag: str, table: str,
                         seasons: Any = None, *, strict: bool = False) -> DataFrame:
    """One lineage record for a partitioned read, children kept in request order."""
    spark = files.sparkSession
    target = _release_row(releases, tag)
    parts = requested_partitions(files, tag, table, seasons)
    targets = spark.createDataFrame([(table, p, i) for i, p in enumerate(parts)],
                                    "table_name string, partition string, ordinal int")
    # One row per requested season: small, and used by the checks and the roll-up.
    served = served_files(releases, files, stored, tag, targets).join(
        targets.select("partition", "ordinal"), "partition"
    ).persist()
    unserved = served.where(F.col("served_tag").isNull()).count()
    if unserved:
        raise DataNotAvailableError(f"{unserved} partition(s) of {table!r} have no good copy in {tag!r} or earlier")
    _warn_fallbacks(served, f"{table} seasons", F.col("partition"), strict)
    child = F.struct("partition", F.col("served_tag").alias("tag"), "version", "path", "fallback_reason")
    rolled = served.groupBy("table_name").agg(
        F.max_by("version", F.col("version").try_cast("bigint")).alias("version"),
        F.min("written_at").alias("fetched_at"),
        F.min_by("fallback_reason", F.when(F.col("fallback_reason").isNotNull(), F.col("ordinal"))).alias(
            "fallback_reason"),
        F.regexp_extract(F.min_by("path", "ordinal"), r"^(.*)/[^/]*$", 1).alias("path_prefix"),
        F.transform(F.sort_array(F.collect_list(F.struct(F.col("ordinal").alias("o"), child.alias("c")))),
                    lambda s: s["c"]).alias("partitions"),
    )
    return rolled.select(
        F.lit(target["source"]).alias("source"), "table_name", "version", "fetched_at", "fallback_reason",
        "path_prefix", F.lit(target["license"]).alias("license"), F.lit(target["attribution"]).alias("attribution"),
        "partitions",
    )


# ---------------------------------------------------------------- catalog views


def _partition_number(c: Column) -> Column:
    return F.trim(c).try_cast("bigint")


def table_catalog(files: DataFrame) -> DataFrame:
    """Tables of each release with key, season column, partitioning, rows and year range."""
    first = F.struct(
        F.col("partition").isNull().alias("n0"), _partition_number(F.col("partition")).alias("n1"),
        F.col("partition").alias("n2"),
    )
    return files.groupBy("tag", "table_name").agg(
        F.first("source").alias("source"),
        F.min_by(F.struct("primary_key", "season_column", "columns"), first).alias("d"),
        F.count(F.col("partition")).alias("_np"),
        F.count_distinct("partition").alias("partitions"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
    ).select(
        "source", "tag", "table_name", F.col("d.primary_key").alias("primary_key"),
        F.col("d.season_column").alias("season_column"), (F.col("_np") > 0).alias("partitioned"), "partitions",
        "rows", "min_year", "max_year", F.size("d.columns").alias("n_columns"),
    )


def season_coverage(files: DataFrame) -> DataFrame:
    """Seasons each partitioned table of each release covers, compressed into runs."""
    parts = files.where(F.col("partition").isNotNull()).select("tag", "table_name",
                                                              F.trim(F.col("partition")).alias("p")).distinct()
    per = parts.groupBy("tag", "table_name").agg(
        F.bool_and(F.col("p").rlike(r"^-?[0-9]+$")).alias("all_int"),
        F.count(F.lit(1)).alias("n_partitions"),
        F.array_join(F.sort_array(F.collect_list("p")), ", ").alias("as_text"),
    )
    runs = coverage_runs(parts.where(F.col("p").rlike(r"^-?[0-9]+$")), ["tag", "table_name"], "p")
    j = per.join(runs.select("tag", "table_name", F.col("coverage").alias("as_runs")), ["tag", "table_name"], "left")
    return j.select("tag", "table_name",
                    F.when(F.col("all_int"), F.col("as_runs")).otherwise(F.col("as_text")).alias("coverage"),
                    "n_partitions")


def storage_inventory(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Bytes and partitions actually present in storage per source, release and table."""
    s = stored.select(F.col("path").alias("_sp"), F.col("bytes").alias("_sb"))
    present = files.join(s, files["path"] == s["_sp"], "inner")
    per_path = present.groupBy("source", "tag", "table_name", "path").agg(F.first("_sb").alias("b"),
                                                                          F.count("partition").alias("_np"))
    bytes_ = per_path.groupBy("source", "tag", "table_name").agg(F.sum("b").cast("bigint").alias("bytes"))
    parts = present.groupBy("source", "tag", "table_name").agg(
        F.count_distinct("partition").alias("_d"), F.count("partition").alias("_n")
    )
    return bytes_.join(parts, ["source", "tag", "table_name"]).select(
        "source", "tag", "table_name", "bytes", F.when(F.col("_n") > 0, F.col("_d")).alias("partitions")
    )


def source_freshness(releases: DataFrame, files: DataFrame, stored: DataFrame) -> DataFrame:
    """Per source: the newest complete local release against the newest published one."""
    s = stored.select(F.col("path").alias("_sp"), F.col("bytes").alias("_sb"), F.col("sha256").alias("_ss"))
    f = files.join(s, files["path"] == s["_sp"], "left")
    good = F.col("_sp").isNotNull() & F.col("_ss").isNotNull() & (F.lower(F.col("_ss")) == F.lower(F.col("sha256"))) \
        & (F.col("_sb") == F.col("bytes"))
    complete = f.groupBy("tag").agg(F.bool_and(good).alias("complete")).where(F.col("complete"))
    r = releases.select("source", "tag", "built_at", "withdrawn")
    local = r.join(complete, "tag").groupBy("source").agg(F.max_by("tag", newest_order()).alias("local"))
    latest = r.where(~F.col("withdrawn")).groupBy("source").agg(
        F.max_by(F.struct("tag", "built_at"), newest_order()).alias("l")
    )
    out = r.select("source").distinct().join(local, "source", "left").join(latest, "source", "left")
    return out.select("source", "local", F.col("l.tag").alias("latest"), F.col("l.built_at").alias("released"),
                      F.coalesce(F.col("local") == F.col("l.tag"), F.lit(False)).alias("up_to_date"))


def release_diff(files: DataFrame, old_tag: str, new_tag: str) -> DataFrame:
    """Tables and partitions added, removed, changed or unchanged between two releases, with row deltas."""
    # A partition may be several files.
    parts = files.groupBy("tag", "table_name", "partition").agg(
        F.array_sort(F.collect_set("fingerprint")).alias("fingerprint"), F.sum("rows").alias("rows"),
        F.array_sort(F.collect_set("path")).alias("path"))
    a = parts.where(F.col("tag") == old_tag).alias("a")
    b = parts.where(F.col("tag") == new_tag).alias("b")
    j = a.join(b, (F.col("a.table_name") == F.col("b.table_name"))
               & F.col("a.partition").eqNullSafe(F.col("b.partition")), "full_outer")
    in_a, in_b = F.col("a.table_name").isNotNull(), F.col("b.table_name").isNotNull()
    change = (
        F.when(~in_a, "added").when(~in_b, "removed")
        .when(F.col("a.fingerprint") == F.col("b.fingerprint"), "unchanged")
        .otherwise("changed")
    )
    return j.select(
        F.coalesce("a.table_name", "b.table_name").alias("table_name"),
        F.when(in_a, F.col("a.partition")).otherwise(F.col("b.partition")).alias("partition"),
        change.alias("change"),
        F.col("a.rows").alias("rows_old"),
        F.col("b.rows").alias("rows_new"),
        (F.coalesce(F.col("b.rows"), F.lit(0)) - F.coalesce(F.col("a.rows"), F.lit(0))).alias("row_delta"),
        (in_a & in_b & (F.col("a.path") == F.col("b.path"))).alias("same_path"),
    )


# ---------------------------------------------------------------- sync and retention


def sync_plan(files: DataFrame, stored: DataFrame, tag: str, tables: Any = None, seasons: Any = None) -> DataFrame:
    """Objects of release ``tag`` (chosen tables and seasons) that are absent or fail their checksum.

    Seasons compare as text after trimming and are ignored for whole-file
    tables. A table or season the release does not publish is an error.
    """
    t = files.where(F.col("tag") == tag)
    if tables is not None:
        names = [tables] if isinstance(tables, str) else list(tables)
        # Bounded: one row per table of one release.
        published = {r[0] for r in t.select("table_name").distinct().collect()}
        bad = [n for n in names if n not in published]
        if bad:
            raise ValueError(f"release {tag!r} has no table(s) {bad}; it publishes: {', '.join(sorted(published))}")
        t = t.where(F.col("table_name").isin(names))
    if seasons is not None:
        vals = [seasons] if isinstance(seasons, (str, int)) else list(seasons)
        texts = []
        for v in vals:
            if isinstance(v, bool) or isinstance(v, float):
                raise TypeError(f"season {v!r} must be an integer or integer text")
            if str(v).strip() not in texts:
                texts.append(str(v).strip())
        published = {r[0].strip() for r in t.where(F.col("partition").isNotNull()).select("partition").distinct().collect()}
        bad = [s for s in texts if s not in published]
        if bad and published:
            raise DataNotAvailableError(
                f"release {tag!r} does not publish season(s) {', '.join(bad)}; published: {describe_runs(published)}"
            )
        t = t.where(F.col("partition").isNull() | F.trim(F.col("partition")).isin(texts))
    per_path = t.groupBy("path").agg(F.min(F.struct("sha256", "bytes")).alias("c"))
    s = stored.select(F.col("path").alias("_sp"), F.col("bytes").alias("_sb"), F.col("sha256").alias("_ss"))
    j = per_path.join(s, per_path["path"] == s["_sp"], "left")
    good = F.col("_sp").isNotNull() & F.col("_ss").isNotNull() & (F.lower(F.col("_ss")) == F.lower(F.col("c.sha256"))) \
        & (F.col("_sb") == F.col("c.bytes"))
    return j.where(~good).select("path", F.when(F.col("_sp").isNull(), "missing").otherwise("corrupt").alias("reason"),
                                 F.col("c.bytes").alias("bytes"))


def retention_plan(releases: DataFrame, files: DataFrame, stored: DataFrame, drop: Iterable[str] = ()) -> DataFrame:
    """Stored objects to delete when releases are dropped: 'dropped' or 'orphan' paths, never a kept file.

    This is a dry run: it only reports. Fails when a kept release has a
    catalog row without a path, rather than treat that release as
    referencing nothing.
    """
    drop = list(drop)
    kept_tags = releases.select("tag").where(~F.col("tag").isin(drop) if drop else F.lit(True))
    refs = files.select("tag", "path")
    kept_refs = refs.join(kept_tags, "tag", "left_semi")
    if kept_refs.where(F.col("path").isNull()).limit(1).count():
        raise ValueError("a kept release has a catalog row with no path; refusing to plan deletions")
    kept_paths = kept_refs.select("path").distinct()
    any_paths = refs.where(F.col("path").isNotNull()).select("path").distinct().withColumn("_ref", F.lit(True))
    candidates = stored.select("path", "bytes").join(kept_paths, "path", "left_anti")
    j = candidates.join(any_paths, "path", "left")
    return j.select("path", F.when(F.col("_ref"), "dropped").otherwise("orphan").alias("reason"), "bytes")


def newest_tags(releases: DataFrame, source: str, n: int = 2) -> list[str]:
    """The ``n`` newest release tags of a source, newest last (bounded by ``n``)."""
    rows = (
        releases.where(F.col("source") == source)
        .select("tag", newest_order().alias("o"))
        .orderBy(F.desc("o"))
        .limit(n)
        .collect()
    )
    return [r["tag"] for r in reversed(rows)]


__all__ = [
    "checksum_audit", "file_status", "last_good_partitions", "last_good_tables", "newest_tags", "partition_provenance",
    "release_diff", "release_history", "resolve_latest", "resolve_pins", "retention_plan", "schema_audit",
    "season_coverage", "served_files", "source_freshness", "storage_inventory", "sync_plan", "table_catalog",
    "table_provenance", "warn_if_not_latest",
]


def is_stale(last_checked: Column, ttl_seconds: int, now: Any) -> Column:
    """A source needs a fresh check when it was never checked or ``now >= last_checked + ttl``."""
    due = last_checked + F.make_interval(secs=F.lit(ttl_seconds))
    return last_checked.isNull() | (F.lit(now).cast("timestamp") >= due)


def retire_releases(releases: DataFrame, files: DataFrame, stored: DataFrame, drop: Iterable[str],
                    out: str) -> DataFrame:
    """The explicit second step of retention: retire releases, then hand over the deletion list.

    Writes, under ``out``, a new catalog without the dropped releases
    (``releases`` and ``release_files``) first, and only then the list of
    stored objects that no remaining release refers to (``delete``). Nothing
    is deleted here: the list goes to whoever owns the store. Returns the
    deletion list as written.
    """
    drop = list(drop)
    plan = retention_plan(releases, files, stored, drop)
    keep = ~F.col("tag").isin(drop) if drop else F.lit(True)
    releases.where(keep).write.mode("errorifexists").parquet(f"{out}/releases")
    files.where(keep).write.mode("errorifexists").parquet(f"{out}/release_files")
    plan.write.mode("errorifexists").parquet(f"{out}/delete")
    return files.sparkSession.read.parquet(f"{out}/delete")

"""dugout: versioned baseball tables as Spark DataFrames.

The package reads game-level tables (plays, box scores, game facts) and
season-level tables from published releases, applies the safe default
filters that prevent double counting, and runs the upkeep of those releases
(publishing, sync, audits, fallback to the last good copy, lineage and
retention) as Spark jobs.

Subpackages:

* ``dugout.functions``  column expressions and argument rules shared by readers and jobs
* ``dugout.sources``    table specifications, readers and the release catalog
* ``dugout.operators``  analytics, data-quality checks, catalog and snapshot operators
* ``dugout.plans``      ready-to-run jobs over a folder of tables
* ``dugout.streaming``  Structured Streaming jobs over arriving plays and games
"""

from dugout.errors import (
    DataNotAvailableError,
    IncompatibleDataError,
    SchemaChangedError,
    StaleDataWarning,
)

__all__ = [
    "DataNotAvailableError",
    "IncompatibleDataError",
    "SchemaChangedError",
    "StaleDataWarning",
]

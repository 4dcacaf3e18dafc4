"""Errors and warnings raised by readers and release operators."""

from __future__ import annotations


class DataNotAvailableError(LookupError):
    """A requested season, table or release has no data, or no good copy exists."""


class SchemaChangedError(RuntimeError):
    """No release with a supported schema version is published."""


class IncompatibleDataError(RuntimeError):
    """A pinned release has a schema version this library does not support."""


class StaleDataWarning(UserWarning):
    """Older data than requested is being served (fallback or non-latest release)."""


def warn_or_raise(message: str, *, strict: bool) -> None:
    """Emit a StaleDataWarning, or raise it as an error in strict mode."""
    import warnings

    if strict:
        raise StaleDataWarning(message)
    warnings.warn(message, StaleDataWarning, stacklevel=3)

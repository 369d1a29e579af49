"""Exceptions raised by the library. None of them leaves a table partially updated."""


class MirrorError(Exception):
    """Base class for the library's exceptions."""


class ConfigurationError(MirrorError):
    """A setting is missing or unsafe."""


class SchemaMismatchError(MirrorError):
    """The incoming schema is incompatible with the table's schema."""


class DuplicateKeyError(MirrorError):
    """Multiple rows share a key that must be unique."""


class NameCollisionError(MirrorError):
    """Two tables map to the same name."""


class TableNotFoundError(MirrorError):
    """The database is reachable, but the table does not exist."""


class NoPreviousVersionError(MirrorError):
    """The table has no previous version to roll back to."""


class ConcurrentModificationError(MirrorError):
    """Another writer changed the table while a new version was being written."""

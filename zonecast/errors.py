"""Exceptions raised by jobs."""


class ZonecastError(Exception):
    """Base class for this package's exceptions."""


class MissingInputError(ZonecastError, FileNotFoundError):
    """A table, frame, folder or model that a job needs does not exist."""


class DataQualityError(ZonecastError):
    """The data failed a quality check that downstream steps rely on."""


class WriteConflictError(ZonecastError):
    """A concurrent writer modified a stored output before this write could commit."""

"""Exceptions that callers can catch and handle."""


class VitalSparkError(Exception):
    """Base class for this library's exceptions."""


class MissingColumnError(VitalSparkError):
    """An input table is missing a required column."""


class ModelNotFoundError(VitalSparkError):
    """A model name has no registry pointer, or a model ID has no complete version."""


class SizeLimitError(VitalSparkError):
    """Data that must fit in a single process, such as a column list, exceeds its size limit."""


class StorageError(VitalSparkError):
    """A storage location is unusable or does not contain the expected data."""

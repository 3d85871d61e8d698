"""Exceptions raised for invalid job input or configuration, with actionable messages."""


class TillmarkError(Exception):
    """Base class for errors that the CLI reports without a stack trace."""


class ConfigurationError(TillmarkError):
    """A setting or argument is invalid."""


class MissingInputError(TillmarkError):
    """An input file or table does not exist or was only partially written."""


class EmptyInputError(TillmarkError):
    """A required input table is empty."""


class SchemaError(TillmarkError):
    """An input is missing expected columns or a required value."""


class DuplicateKeyError(TillmarkError):
    """A table contains duplicate keys."""


class IncompleteOutputError(TillmarkError):
    """A job continued after a failure and wrote only partial output."""


class AccuracyError(TillmarkError):
    """A result cannot be computed or represented with the guaranteed accuracy."""

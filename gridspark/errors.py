"""Errors that stop a job before it changes a stored table."""


class InputError(ValueError):
    """An input cannot be loaded."""


class SchemaMismatch(InputError):
    """A declared column is missing from an input or has a different data type."""


class EmptyInput(InputError):
    """An input is empty, so loading it would truncate the stored table."""


class MalformedTimes(InputError):
    """A date or timestamp could not be parsed in strict mode."""


class DuplicateKeys(InputError):
    """A write would introduce duplicate keys into a table that requires one row per key."""


class FetchFailed(InputError):
    """A remote request exhausted its retries without a valid response."""

"""Exceptions for problems that users can fix by changing the input or settings."""


class HeliotripError(Exception):
    """Base class for all exceptions raised explicitly by this library."""


class InputError(HeliotripError):
    """The input data is invalid."""


class SettingsError(HeliotripError, ValueError):
    """A setting is unknown, out of range or conflicts with another setting."""


class StoreError(HeliotripError):
    """A store or output folder is missing, already exists or has unexpected contents."""


class ConflictError(StoreError):
    """Another job concurrently modified the store or output folder."""

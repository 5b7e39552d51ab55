"""Exceptions that abort a load."""


class DataQualityError(RuntimeError):
    """A blocking check failed, so the table it validates was not published."""


class ConcurrentChangeError(RuntimeError):
    """Another job changed a table while this one was writing it; nothing was overwritten."""

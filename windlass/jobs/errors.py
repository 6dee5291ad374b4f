"""Exceptions raised when a job's validation or concurrency checks fail."""


class BackfillError(RuntimeError):
    """A window was rejected or failed validation. The ledger records the same message."""


class WindowsStillRunning(BackfillError):
    """Some windows are still claimed by a concurrent or killed run. All others are loaded."""


class ClaimLost(BackfillError):
    """Another run now owns the window, so this run can neither write nor record it."""


class PartitionChanged(BackfillError):
    """A concurrent writer modified the files about to be replaced. Nothing was written."""


class RowLossError(RuntimeError):
    """The output row count does not reconcile with the input row count."""


def error_text(error: BaseException) -> str:
    """Return the error's full message for the ledger, or its type name if the message is empty."""
    return str(error) or type(error).__name__

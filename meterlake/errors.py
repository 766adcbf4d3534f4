"""Exceptions raised for expected job failures."""


class MeterlakeError(Exception):
    """Base class for all meterlake errors."""


class ColumnMismatchError(MeterlakeError):
    """An input is missing required columns or has columns that are not in the target table."""


class LakeConflictError(MeterlakeError):
    """A namespace or table already exists with a different location or layout."""


class DataQualityError(MeterlakeError):
    """A job in strict mode found a missing page, an incomplete load or a malformed value."""


class ReconciliationError(MeterlakeError):
    """A reconciliation check found mismatched row counts."""


class ExtractionError(MeterlakeError):
    """A feed could not be downloaded from the trip API."""


class MissingPageError(ExtractionError):
    """The trip API did not return a page, even after retries."""


class ConvergenceError(MeterlakeError):
    """A model fit did not converge within the maximum number of iterations."""

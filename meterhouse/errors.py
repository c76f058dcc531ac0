"""Non-retryable errors."""


class MeterhouseError(Exception):
    """Base class for errors that require a change to the inputs or configuration."""


class MissingInputError(MeterhouseError, FileNotFoundError):
    """A required file, dataset or model is missing."""


class SchemaError(MeterhouseError):
    """An input is missing a required column."""


class DataQualityError(MeterhouseError):
    """A dataset failed a data quality check before being published."""


class NotEnoughDataError(MeterhouseError):
    """A model's training or test set is empty."""

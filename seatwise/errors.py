"""User-correctable errors. The CLI reports them without a stack trace."""


class JobError(ValueError):
    """A job cannot run with the given inputs or options."""


class InputError(JobError):
    """An input table is missing or does not match its declared schema."""


class OutputError(JobError):
    """The output folder cannot be used for this run."""


class MissingClassError(JobError):
    """The training data does not contain both churned and retained accounts."""

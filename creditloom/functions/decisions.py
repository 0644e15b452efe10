"""Convert approval probabilities to applicant-facing decisions. Nulls are propagated."""

from pyspark.sql import Column
from pyspark.sql import functions as F

APPROVAL_THRESHOLD = 0.5


def is_approved(probability: Column) -> Column:
    """Return whether the probability exceeds the threshold. Exactly 0.5 is a rejection."""
    return probability > APPROVAL_THRESHOLD


def predict_status(
    probability: Column, approved_label: str = "Y", rejected_label: str = "N"
) -> Column:
    """Map the probability to the approved or rejected label."""
    return F.when(is_approved(probability), approved_label).when(
        probability.isNotNull(), rejected_label
    )


def verdict(probability: Column) -> Column:
    """Return the decision as a human-readable label."""
    return predict_status(probability, "Approved", "Not approved")


def format_percentage(probability: Column) -> Column:
    """Format the probability as a percentage with two decimal places, e.g. '7.50%'."""
    return F.concat((probability * 100).cast("decimal(5,2)").cast("string"), F.lit("%"))

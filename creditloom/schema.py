"""Feature column inference and the layout of the loan tables."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, NumericType, StringType


class MissingColumnsError(ValueError):
    """Raised when required columns are missing; `columns` lists all of them."""

    def __init__(self, columns: Collection[str]):
        super().__init__(f"Required columns are absent: {', '.join(columns)}")
        self.columns = list(columns)


def require_columns(df: DataFrame, required_cols: Collection[str]) -> None:
    """Raise `MissingColumnsError` if any required column is missing (case-sensitive)."""
    available_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in available_cols]
    if missing_cols:
        raise MissingColumnsError(missing_cols)


def infer_role(data_type: DataType) -> str:
    """Map a data type to its feature role: 'numeric', 'categorical' or 'ignored'."""
    if isinstance(data_type, NumericType):
        return "numeric"
    return "categorical" if isinstance(data_type, StringType) else "ignored"


@dataclass(frozen=True)
class FeatureColumns:
    """A model's input column names, ordered with numeric features before categorical ones."""

    numerics: tuple[str, ...] = ()
    categoricals: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return self.numerics + self.categoricals


@dataclass(frozen=True)
class Layout:
    """The non-feature columns of a training table.

    `key` is unique, non-null and increasing in file order. A row has label 1 if `target` equals
    `positive` exactly. `ignored` lists additional identifier columns, which need not exist.
    """

    key: str = "row_id"
    target: str = "loan_status"
    positive: str = "Y"
    ignored: tuple[str, ...] = ("loan_id",)

    def features(self, df: DataFrame) -> FeatureColumns:
        """Infer the feature columns from the schema, preserving column order."""
        reserved = {self.key, self.target, *self.ignored}
        roles = {
            f.name: infer_role(f.dataType) for f in df.schema if f.name not in reserved
        }
        return FeatureColumns(
            tuple(name for name, role in roles.items() if role == "numeric"),
            tuple(name for name, role in roles.items() if role == "categorical"),
        )


@dataclass(frozen=True)
class Outputs:
    """A model's output column names and the predicted values for label 1 and label 0."""

    prediction: str = "loan_status_pred"
    probability: str = "probability_approved"
    positive: str = "Y"
    negative: str = "N"


LOAN_LAYOUT = Layout()
LOAN_OUTPUTS = Outputs()
LOAN_ID = "loan_id"
LOAN_FEATURES = FeatureColumns(
    numerics=(
        "applicant_income",
        "coapplicant_income",
        "loan_amount",
        "loan_amount_term",
        "credit_history",
    ),
    categoricals=(
        "gender",
        "married",
        "dependents",
        "education",
        "self_employed",
        "property_area",
    ),
)

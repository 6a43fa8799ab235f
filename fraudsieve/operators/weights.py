"""Sample weights. Legitimate rows have weight 1; fraud rows are weighted by inverse class frequency or by amount."""

from dataclasses import dataclass
from enum import Enum
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from fraudsieve.operators.labels import is_fraud


class Weighting(Enum):
    """Weighting strategy for fraud rows: 1, ``1 / fraud_rate``, or ``|amount / (fraud_rate * max_amount)|``."""

    NONE = "none"
    CLASS = "class"
    AMOUNT = "amount"


@dataclass(frozen=True)
class ClassBalance:
    """Training set statistics used to compute sample weights."""

    row_count: int
    fraud_count: int
    max_amount: float | None

    @classmethod
    def of(
        cls, dataset: DataFrame, amount: Column | str = "transaction_amount"
    ) -> Self:
        """Compute a dataset's statistics, raising ``ValueError`` if it has unlabelled rows or no fraud rows."""
        flag = col("is_fraud_flag")
        legitimate_count, fraud_count, unlabelled_count, max_amount = dataset.agg(
            count_if(flag == 0),
            count_if(flag == 1),
            count_if(flag.isNull() | ~flag.isin(0, 1)),
            F.max(amount),
        ).first()
        if unlabelled_count:
            raise ValueError(
                f"{unlabelled_count} rows have no label; build the dataset with a report table"
            )
        if not fraud_count:
            raise ValueError("there is no fraud to learn from")
        return cls(legitimate_count + fraud_count, fraud_count, max_amount)

    @property
    def fraud_rate(self) -> float:
        """The fraction of rows labelled as fraud."""
        return self.fraud_count / self.row_count

    def weight(self, weighting: Weighting) -> Column:
        """Return the sample weight expression for the given strategy."""
        if weighting is Weighting.NONE:
            return lit(1.0)
        if weighting is Weighting.CLASS:
            return when(is_fraud(), 1 / self.fraud_rate).otherwise(1.0)
        if not self.max_amount:
            raise ValueError("amount weights need a largest amount other than 0")
        return when(
            is_fraud(),
            F.abs("transaction_amount") / abs(self.fraud_rate * self.max_amount),
        ).otherwise(1.0)


def training_weights(labelled_df: DataFrame) -> DataFrame:
    """Return the fraud flag, ``class_weight`` and ``amount_weight`` for each event."""
    balance = ClassBalance.of(labelled_df)
    return labelled_df.select(
        "event_id",
        "is_fraud_flag",
        balance.weight(Weighting.CLASS).alias("class_weight"),
        balance.weight(Weighting.AMOUNT).alias("amount_weight"),
    )

"""Label encoding as a pipeline stage, so a saved model retains the codes it was trained with.

A category's code is its sort rank, so adding a category shifts the codes of all later ones. Unlike
MLlib's ``StringIndexer``, the fitted stage stores its categories in a DataFrame rather than on the
driver, and encodes null and unseen values as -1.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from sunloam.operators.encoding import MISSING_CODE, CategoryDictionary, apply_codes

UNKNOWN_COUNT_COLUMN = "unknown_categories"


class CategoryEncoder(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Estimator that fits a category-to-code mapping for the given string columns."""

    def __init__(self, columns: Sequence[str] = ()) -> None:
        super().__init__()
        self._set(inputCols=list(columns))

    def _fit(self, dataset: DataFrame) -> "CategoryCodes":
        entries_df = CategoryDictionary(dataset, self.getInputCols()).entries
        return self._copyValues(
            CategoryCodes(entries_df.select("column_name", "category", "code"))
        )


class CategoryCodes(Model, HasInputCols, MLReadable, MLWritable):
    """Model that encodes strings using ``entries`` and adds an ``unknown_categories`` count."""

    def __init__(self, entries: DataFrame | None = None) -> None:
        super().__init__()
        self.entries = entries

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        null_count = sum(isnull(name).cast("int") for name in columns)
        missing_code_count = sum(
            (col(name) == MISSING_CODE).cast("int") for name in columns
        )
        encoded_df = apply_codes(
            dataset.withColumn(UNKNOWN_COUNT_COLUMN, null_count), columns, self.entries
        )
        return encoded_df.withColumn(
            UNKNOWN_COUNT_COLUMN, missing_code_count - col(UNKNOWN_COUNT_COLUMN)
        )

    def write(self) -> DefaultParamsWriter:
        return _CodesWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _CodesReader(cls)


class _CodesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.entries.write.parquet(f"{path}/data")


class _CodesReader(DefaultParamsReader):
    def load(self, path: str) -> CategoryCodes:
        model = super().load(path)
        model.entries = self.sparkSession.read.parquet(f"{path}/data")
        return model

"""Stages for ``pyspark.ml`` pipelines."""

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from outcomelens.functions.sql import identifier, with_columns
from outcomelens.functions.text import concat_texts
from outcomelens.schema import TEXT_COLUMNS


class TextConcatenator(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Concatenates text columns into one trimmed string. Missing columns are treated as empty strings.

    The defaults produce the text used to train encoders. The stage is persisted with its pipeline.
    """

    collapse = Param(
        Params._dummy(),
        "collapse",
        "reduce runs of white space to one space",
        TypeConverters.toBoolean,
    )
    skipNulls = Param(
        Params._dummy(),
        "skipNulls",
        "leave null texts out, not empty",
        TypeConverters.toBoolean,
    )

    def __init__(
        self,
        *,
        inputCols: Sequence[str] = TEXT_COLUMNS,
        outputCol: str = "combined_text",
        collapse: bool = True,
        skipNulls: bool = False,
    ):
        super().__init__()
        self._set(
            inputCols=list(inputCols),
            outputCol=outputCol,
            collapse=collapse,
            skipNulls=skipNulls,
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        existing_columns = set(dataset.columns)
        text_exprs = [
            f"string({identifier(column)})" if column in existing_columns else "''"
            for column in self.getInputCols()
        ]
        concat_expr = concat_texts(
            text_exprs,
            collapse=self.getOrDefault(self.collapse),
            skip_nulls=self.getOrDefault(self.skipNulls),
        )
        return with_columns(dataset, **{self.getOutputCol(): concat_expr})

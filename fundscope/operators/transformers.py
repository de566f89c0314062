"""Spark ML stages for applications: date fields, text statistics and codes of values and terms.

They are fitted once, saved with the pipeline that holds them, and give later rows the same columns that
they gave when they were fitted, whichever rows are transformed together. Added columns replace columns of
their names.
"""

from __future__ import annotations

import os

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundscope.functions import dates as dt
from fundscope.functions import text as tx
from fundscope.operators.encoders import fit_codes
from fundscope.operators.textfeatures import sized_broadcast

COMMA_TERMS = "split(lower(coalesce(text, '')), ',')"


class DateFields(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds year, month, day, quarter, weekday (Monday 0), hour and minute of the time in ``inputCol``."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = ("year", "month", "day", "quarter", "weekday", "hour", "minute")
        return dataset.withColumns(dict(zip(names, dt.calendar_fields(self.getInputCol()), strict=True)))


class TextStatistics(Transformer, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the length and the number of words between single blanks of each text of ``inputCols``, named
    by ``outputCols`` with ``_len`` and ``_wc`` after it. A missing text reads as 'nan'."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        named = [*zip(self.getInputCols(), self.getOutputCols(), strict=True)]
        return dataset.withColumns({f"{out}_len": tx.char_length(c) for c, out in named} | {f"{out}_wc": tx.blank_word_count(c) for c, out in named})


class CodesWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.codes.write.parquet(os.path.join(path, "codes"))


class CodesReader(DefaultParamsReader):
    def load(self, path: str) -> CodesModel:
        model = super().load(path)
        model.codes = self.sparkSession.read.parquet(os.path.join(path, "codes"))
        return model


class CodesModel(Model, MLReadable, MLWritable):
    """A fitted stage with a table ``codes`` (column_name, value, code), which is saved beside its settings."""

    codes: DataFrame

    def write(self) -> CodesWriter:
        return CodesWriter(self)

    @classmethod
    def read(cls) -> CodesReader:
        return CodesReader(cls)

    def copy(self, extra: dict | None = None) -> CodesModel:
        other = super().copy(extra)
        other.codes = self.codes
        return other


def looked_up(rows: DataFrame, key: Column, table: DataFrame, value: str, out: str) -> DataFrame:
    """``rows`` with ``out`` from ``table`` (value, out) where ``key`` equals ``value``, nulls included. The
    table is broadcast if it is small."""
    own = f"{out}_key"
    table = sized_broadcast(table.select(F.col(value).alias(own), out), tx.BROADCAST_BYTES)
    return rows.drop(out).join(table, key.eqNullSafe(F.col(own)), "left").drop(own)


class ValueCodes(Estimator, HasInputCols, HasOutputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Numbers the distinct values of each of ``inputCols`` from 0 in code-point order. A missing value
    reads as 'nan'."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> ValueCodesModel:
        values = dataset.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), tx.nan_if_null(c).alias("value"))
                                                    for c in self.getInputCols()])).alias("v")).select("v.*")
        model = self._copyValues(ValueCodesModel())
        model.codes = fit_codes(values)
        return model


class ValueCodesModel(CodesModel, HasInputCols, HasOutputCols):
    """Adds each value's number in ``outputCols``; null for values that were not there when it was fitted."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        for column, out in zip(self.getInputCols(), self.getOutputCols(), strict=True):
            table = self.codes.where(F.col("column_name") == column).select("value", F.col("code").alias(out))
            dataset = looked_up(dataset, tx.nan_if_null(column), table, "value", out)
        return dataset


class HasTerms(Params):
    terms = Param(Params._dummy(), "terms", "SQL expression for the array of terms of the column `text`", TypeConverters.toString)

    def term_rows(self, rows: DataFrame, column: str) -> DataFrame:
        """``(text, value)``: each term of each distinct text."""
        texts = rows.select(F.col(column).alias("text")).distinct()
        return texts.select("text", F.explode(F.array_distinct(F.expr(self.getOrDefault(self.terms)))).alias("value"))


class TermCodes(Estimator, HasTerms, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Numbers the distinct terms of a text column with few different texts, such as lists of categories,
    from 0 in code-point order.

    The caller says how texts are prepared and cut into terms: ``terms`` is a SQL expression over ``text``
    that gives an array of strings. It is saved with the stage. By default the lower-cased text is cut at
    commas.
    """

    @keyword_only
    def __init__(self, *, inputCol: str | None = None, outputCol: str | None = None, terms: str = COMMA_TERMS):
        super().__init__()
        self._setDefault(terms=COMMA_TERMS)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> TermCodesModel:
        model = self._copyValues(TermCodesModel())
        model.codes = fit_codes(self.term_rows(dataset, self.getInputCol()).select(F.lit(self.getInputCol()).alias("column_name"), "value"))
        return model


class TermCodesModel(CodesModel, HasTerms, HasInputCol, HasOutputCol):
    """Adds the ascending numbers of each text's terms, without terms that were not there when it was fitted."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        column, out = self.getInputCol(), self.getOutputCol()
        codes = sized_broadcast(self.codes.select("value", "code"), tx.BROADCAST_BYTES)
        known = self.term_rows(dataset, column).join(codes, "value").groupBy("text").agg(F.array_sort(F.collect_list("code")).alias(out))
        found = looked_up(dataset, F.col(column), known, "text", out)
        return found.withColumn(out, F.coalesce(out, F.array().cast("array<int>")))

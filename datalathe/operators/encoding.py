"""Scale and encode model inputs. Fitting is separate from transforming, so test rows never leak into statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode,
    sqrt,
    stddev_pop,
    when,
)

from datalathe.functions.columns import (
    ColumnLike,
    as_column,
    constant_array,
    quote_identifier,
)
from datalathe.functions.numeric import finite_or_null
from datalathe.operators.cleaning import drop_missing
from datalathe.operators.joins import LookupTable, join_lookup
from datalathe.operators.ordering import row_index
from datalathe.operators.profiling import (
    category_counts,
    most_frequent_value,
    summarize_columns,
)
from datalathe.operators.quantiles import quantile_edges
from datalathe.operators.reshape import to_long
from datalathe.runtime import collect_at_most, create_local_df

# A saved pipeline keeps its categories in memory, just as the downstream model keeps one weight per category.
MAX_SAVED_CATEGORIES = 1_000_000
_CATEGORY_KEYS = ("_input", "_category")


class ScalerParams(NamedTuple):
    """Parameters for scaling as ``(x - center) / spread``. A column with zero spread is only centred."""

    center: float = 0.0
    spread: float = 1.0
    fill: float | None = None

    def apply(self, column: ColumnLike) -> Column:
        """Scale the column. Missing values are imputed with ``fill``, or stay null if it is not set."""
        value = (
            finite_or_null(column)
            if self.fill is None
            else coalesce(finite_or_null(column), lit(self.fill))
        )
        return (value - self.center) / (self.spread or 1.0)

    def sql(self, name: str) -> str:
        """Return the SQL expression equivalent to ``apply``."""
        column = quote_identifier(name)
        fill = "null" if self.fill is None else f"{self.fill}D"
        return f"(if(abs({column}) < double('inf'), {column}, {fill}) - {self.center}D) / {self.spread or 1.0}D"


def fit_standard_scales(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalerParams]:
    """Compute the mean and population standard deviation of each column's finite values."""
    finite_df = df.select(
        *(finite_or_null(name).cast("double").alias(name) for name in columns)
    )
    agg_exprs = (avg("value"), stddev_pop("value"), F.min("value"), F.max("value"))
    stats = (
        to_long(finite_df, [], columns)
        .dropna()
        .groupBy("column_name")
        .agg(*agg_exprs)
        .collect()
    )
    scalers = {
        name: ScalerParams(mean, std) if low < high else ScalerParams(low)
        for name, mean, std, low, high in stats
    }
    return {name: scalers.get(name, ScalerParams()) for name in columns}


def fit_robust_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerParams]:
    """Compute the exact median and interquartile range of each column's finite values."""
    stats = summarize_columns(df, columns).select("column_name", "edges").collect()
    scalers = {
        name: ScalerParams(median, q3 - q1) for name, (_, q1, median, q3, _) in stats
    }
    return {name: scalers.get(name, ScalerParams()) for name in columns}


def standard_scale(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Scale columns to mean 0 and population standard deviation 1, fitting on ``fit_on`` (default: ``df``)."""
    scalers = fit_standard_scales(df if fit_on is None else fit_on, columns)
    return df.withColumns(
        {name: scaler.apply(name) for name, scaler in scalers.items()}
    )


def robust_scale(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame | None = None
) -> DataFrame:
    """Scale columns to median 0 and interquartile range 1, fitting on ``fit_on`` (default: ``df``)."""
    scalers = fit_robust_scales(df if fit_on is None else fit_on, columns)
    return df.withColumns(
        {name: scaler.apply(name) for name, scaler in scalers.items()}
    )


def composite_score(
    df: DataFrame, directions: Mapping[str, int], name: str = "score"
) -> DataFrame:
    """Add the mean of the robust-scaled columns, each weighted +1 or -1. It is null if any input is missing."""
    scalers = fit_robust_scales(df, list(directions))
    terms = (
        scalers[column].apply(column) * sign for column, sign in directions.items()
    )
    return df.withColumn(name, reduce(add, terms) / len(directions))


def quantile_tiers(
    df: DataFrame,
    column: str,
    labels: Sequence[str],
    name: str = "tier",
    allow_empty: bool = False,
) -> DataFrame:
    """Bin a column into equal-frequency tiers, lowest first. Upper edges are inclusive, and ties share a tier.

    Raises ``ValueError`` if ties produce duplicate bin edges, unless ``allow_empty`` is set.
    """
    edges = quantile_edges(df, column, len(labels)) or []
    if len(set(edges)) < len(edges) and not allow_empty:
        raise ValueError(
            f"{column} has too many equal values for {len(labels)} tiers; the edges are {edges}."
        )
    value = finite_or_null(column)
    tier_index = reduce(
        add,
        ((value > edge).cast("int") for edge in edges[1:-1]),
        when(value.isNotNull(), 0),
    )
    return df.withColumn(name, get(constant_array(labels, "string"), tier_index))


def fit_label_codes(df: DataFrame, column: str) -> DataFrame:
    """Assign each distinct value of a column a zero-based ``<column>_code``, in sorted order."""
    return row_index(
        drop_missing(df.select(column)).distinct(), [column], name=f"{column}_code"
    )


def extend_label_codes(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Append codes for the column's unseen values, in sorted order, leaving the existing ``codes`` unchanged."""
    code_column = f"{column}_code"
    unseen_df = df.select(column).distinct().join(codes, column, "left_anti")
    return codes.unionByName(
        fit_label_codes(unseen_df, column).withColumn(
            code_column, col(code_column) + codes.count()
        )
    )


def label_encode(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Add ``<column>_code``, which is null for values not seen during fitting."""
    return join_lookup(df, codes, [column])


def label_decode(df: DataFrame, column: str, codes: DataFrame) -> DataFrame:
    """Add ``column`` by looking up the original value of each ``<column>_code``."""
    return join_lookup(df, codes, [f"{column}_code"])


def one_hot(df: DataFrame, cardinalities: Mapping[str, int]) -> DataFrame:
    """One-hot encode code columns as sparse vectors, given their cardinalities. A null code gives all zeros."""
    for name, cardinality in cardinalities.items():
        # Map null to an extra, final category, which the encoder drops (dropLast).
        metadata = {"ml_attr": {"type": "nominal", "num_vals": cardinality + 1}}
        df = df.select(
            "*", coalesce(name, lit(cardinality)).alias("_code", metadata=metadata)
        ).drop(name)
        df = (
            OneHotEncoder(inputCol="_code", outputCol=name)
            .fit(df)
            .transform(df)
            .drop("_code")
        )
    return df


def fit_preprocessor(
    train: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute preprocessing statistics, one row per feature. Use ``keys`` to fit a few groups separately.

    A numeric column gets a ``fill`` (its exact median), and the ``center`` and ``spread`` of the imputed
    column. A categorical column gets one row per ``category``, with ``is_fill`` marking the mode. A column
    whose values are all missing produces no feature.
    """
    column_stats = summarize_columns(train, numeric, 2, keys)
    row_counts = train.groupBy(*keys).count()
    summaries = (
        column_stats.join(broadcast(row_counts), list(keys))
        if keys
        else column_stats.withColumn("count", row_counts.scalar())
    )
    # The imputed column is the observed values plus copies of the median, so its moments need no second scan.
    n = col("n")
    row_count = col("count")
    median = col("edges")[1]
    delta = median - col("mean")
    missing_fraction = (row_count - n) / row_count
    stddev = sqrt(
        (col("sum_of_squares") + delta * delta * n * missing_fraction) / row_count
    )
    numeric_stats = summaries.select(
        *keys,
        "column_name",
        median.alias("fill"),
        (col("mean") + delta * missing_fraction).alias("center"),
        when(stddev > 0, stddev).otherwise(1.0).alias("spread"),
        lit(None).cast("string").alias("category"),
        lit(False).alias("is_fill"),
    )
    if not categorical:
        return numeric_stats
    counts = category_counts(train, categorical, keys).dropna(subset=["value"])
    modes = counts.groupBy(*keys, "column_name").agg(
        most_frequent_value().alias("_mode")
    )
    categorical_stats = counts.join(broadcast(modes), [*keys, "column_name"]).select(
        *keys,
        "column_name",
        col("value").alias("category"),
        (col("value") == col("_mode")).alias("is_fill"),
    )
    return numeric_stats.unionByName(categorical_stats, allowMissingColumns=True)


@dataclass(frozen=True)
class Preprocessor:
    """Median imputation and standard scaling for numeric inputs; mode imputation and one-hot encoding for categoricals.

    Only per-column statistics are held on the driver. Categories stay in the ``codes`` table, whatever their cardinality.
    """

    scales: dict[str, ScalerParams]
    modes: dict[str, str]
    sizes: dict[str, int]
    codes: LookupTable | None

    @classmethod
    def from_table(cls, statistics: DataFrame) -> Preprocessor:
        """Build a preprocessor from the output of ``fit_preprocessor``, which should be cheap to rescan."""
        is_numeric = col("category").isNull()
        fill_rows = sorted(
            statistics.filter(is_numeric | col("is_fill")).collect(),
            key=lambda row: row.column_name,
        )
        scalers = {
            row.column_name: ScalerParams(row.center, row.spread, row.fill)
            for row in fill_rows
            if row.category is None
        }
        modes = {
            row.column_name: row.category
            for row in fill_rows
            if row.category is not None
        }
        if not modes:
            return cls(scalers, modes, {}, None)
        categories = statistics.filter(~is_numeric).select("column_name", "category")
        codes = LookupTable(
            row_index(categories, ["category"], ["column_name"], "code").toDF(
                *_CATEGORY_KEYS, "_code"
            ),
            _CATEGORY_KEYS,
        )
        return cls(
            scalers,
            modes,
            dict(codes.table.groupBy(_CATEGORY_KEYS[0]).count().collect()),
            codes,
        )

    def scaled(self) -> dict[str, Column]:
        """Return an imputed and standardised expression for each numeric input."""
        return {name: scaler.apply(name) for name, scaler in self.scales.items()}

    def filled(self) -> dict[str, Column]:
        """Return an expression for each categorical input that replaces nulls with its mode."""
        return {
            name: coalesce(as_column(name).cast("string"), lit(mode))
            for name, mode in self.modes.items()
        }

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the MLlib vector ``features``: numeric inputs in name order, followed by the one-hot indicators.

        The vector is sparse when that is more compact. It is a single zero if no input had any value when fitted.
        """
        numeric_exprs = (
            list(self.scaled().values()) if self.scales or self.modes else [lit(0.0)]
        )
        numeric_cols = {f"_number_{i}": expr for i, expr in enumerate(numeric_exprs)}
        cardinalities = {}
        for name, value in self.filled().items():
            cardinalities[code_col := f"_code_{len(cardinalities)}"] = self.sizes[name]
            keyed_df = df.withColumns(
                dict(zip(_CATEGORY_KEYS, (lit(name), value), strict=True))
            )
            df = (
                self.codes.attach(keyed_df)
                .withColumnRenamed("_code", code_col)
                .drop(*_CATEGORY_KEYS)
            )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, *cardinalities], outputCol="features"
        )
        return assembler.transform(
            one_hot(df.withColumns(numeric_cols), cardinalities)
        ).drop(*numeric_cols, *cardinalities)

    def pipeline(self, spark: SparkSession, *models: Transformer) -> PipelineModel:
        """Express ``transform`` as built-in MLlib stages followed by ``models``, to save and load as one pipeline."""
        numeric_exprs = (
            [scaler.sql(name) for name, scaler in self.scales.items()]
            if self.scales or self.modes
            else ["0D"]
        )
        # Embed the mode as a hex literal to avoid SQL escaping. The '=' prefix is needed as MLlib rejects empty categories.
        categorical_exprs = [
            f"'=' || coalesce(string({quote_identifier(name)}), string(X'{mode.encode().hex()}'))"
            for name, mode in self.modes.items()
        ]
        numeric_cols = [f"_number_{i}" for i in range(len(numeric_exprs))]
        text_cols, code_cols, one_hot_cols = (
            [f"_{prefix}_{i}" for i in range(len(categorical_exprs))]
            for prefix in ("text", "code", "marks")
        )
        select_list = ", ".join(
            map(
                "{} AS {}".format,
                numeric_exprs + categorical_exprs,
                numeric_cols + text_cols,
            )
        )
        stages = [SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")]
        if self.modes:
            category_rows = collect_at_most(
                self.codes.table.orderBy("_code"),
                MAX_SAVED_CATEGORIES,
                "categories to save",
            )
            for name, text_col, code_col in zip(
                self.modes, text_cols, code_cols, strict=True
            ):
                labels = [
                    f"={category}"
                    for column, category, _ in category_rows
                    if column == name
                ]
                stages.append(
                    StringIndexerModel.from_labels(
                        labels, text_col, code_col, handleInvalid="keep"
                    )
                )
            stages.append(OneHotEncoder(inputCols=code_cols, outputCols=one_hot_cols))
        stages.append(
            VectorAssembler(inputCols=numeric_cols + one_hot_cols, outputCol="features")
        )
        temp_cols = ", ".join(numeric_cols + text_cols + code_cols + one_hot_cols)
        stages.append(
            SQLTransformer(statement=f"SELECT * EXCEPT ({temp_cols}) FROM __THIS__")
        )
        empty_df = create_local_df(
            spark,
            [],
            ", ".join(
                f"{quote_identifier(name)} int"
                for name in ("_", *self.scales, *self.modes)
            ),
        )
        return PipelineModel([*Pipeline(stages=stages).fit(empty_df).stages, *models])


def encode_long(df: DataFrame, statistics: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Encode inputs as sparse ``(feature, value)`` rows using ``fit_preprocessor`` statistics, at any cardinality.

    One-hot indicators are named ``column=value`` and emitted only where they are 1.
    """
    preprocessor = Preprocessor.from_table(statistics)

    def unpivot(
        columns: Mapping[str, Column], value_name: str, value_type: str
    ) -> DataFrame:
        exploded_df = df.select(
            *keep, posexplode(array(*columns.values()).cast(f"array<{value_type}>"))
        )
        name = get(constant_array(columns, "string"), "pos")
        return exploded_df.select(
            *keep, name.alias("column_name"), col("col").alias(value_name)
        )

    numeric_df = unpivot(preprocessor.scaled(), "value", "double").withColumnRenamed(
        "column_name", "feature"
    )
    if preprocessor.codes is None:
        return numeric_df
    categorical_df = unpivot(preprocessor.filled(), "category", "string").toDF(
        *keep, *_CATEGORY_KEYS
    )
    matched_df = preprocessor.codes.attach(categorical_df, "left_semi", rescan=True)
    return numeric_df.union(
        matched_df.select(*keep, concat_ws("=", *_CATEGORY_KEYS), lit(1.0))
    )

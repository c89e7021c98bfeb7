"""Apply a fitted feature space to a DataFrame. All transformations are map-only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from opinionflow.ml.feature_space import FeatureSpace
from opinionflow.ml.matrix import CooMatrix
from opinionflow.shipping import make_arrow_udf


def _encode_features(
    spark: SparkSession,
    space: FeatureSpace,
    convert: Callable[[CooMatrix], pa.Array],
    return_type: DataType | str,
) -> Column:
    def encode(inputs: pa.Array) -> pa.Array:
        return convert(space.encode(pa.RecordBatch.from_struct_array(inputs)))

    # The placeholder field keeps the struct valid when the space has no features.
    return make_arrow_udf(spark, encode, return_type)(
        struct(lit(0).alias("_row"), *space.input_columns)
    )


def _to_sparse_list_arrays(matrix: CooMatrix) -> list[pa.Array]:
    order = np.argsort(matrix.rows * matrix.width + matrix.columns, kind="stable")
    offsets = pa.array(
        np.append(0, np.cumsum(np.bincount(matrix.rows, minlength=matrix.height))),
        pa.int32(),
    )
    flat_arrays = matrix.columns[order].astype(np.int32), matrix.values[order]
    return [pa.ListArray.from_arrays(offsets, array) for array in flat_arrays]


def to_dense_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def encode_sparse_features(spark: SparkSession, space: FeatureSpace) -> Column:
    """Encode each row's non-zero features as a struct of ascending `indices` and their `values`."""

    def to_struct(matrix: CooMatrix) -> pa.Array:
        return pa.StructArray.from_arrays(
            _to_sparse_list_arrays(matrix), ["indices", "values"]
        )

    return _encode_features(
        spark, space, to_struct, "struct<indices: array<int>, values: array<double>>"
    )


def encode_feature_vector(spark: SparkSession, space: FeatureSpace) -> Column:
    """Encode each row's features as a sparse MLlib vector."""

    def to_vectors(matrix: CooMatrix) -> pa.Array:
        vector_types = np.zeros(matrix.height, np.int8)
        sizes = np.full(matrix.height, matrix.width, np.int32)
        fields = list(to_arrow_type(VectorUDT.sqlType()))
        list_arrays = [
            array.cast(field.type)
            for array, field in zip(_to_sparse_list_arrays(matrix), fields[2:])
        ]
        return pa.StructArray.from_arrays(
            [vector_types, sizes, *list_arrays], fields=fields
        )

    return _encode_features(spark, space, to_vectors, VectorUDT())


def components(spark: SparkSession, space: FeatureSpace) -> Column:
    """Project each row onto the SVD components of a reduced feature space, returning an array column."""
    projection_matrix = space.directions

    def project(matrix: CooMatrix) -> pa.Array:
        return to_dense_list_array(matrix.times(projection_matrix))

    return _encode_features(spark, space.uncompressed(), project, "array<double>")


def score_rows(
    spark: SparkSession,
    space: FeatureSpace,
    score_fn: Callable[[CooMatrix], np.ndarray],
) -> Column:
    """Score each row by applying `score_fn` to the feature matrix."""
    return _encode_features(
        spark, space, lambda matrix: pa.array(score_fn(matrix)), "double"
    )


def linear_score(
    spark: SparkSession, space: FeatureSpace, weights: np.ndarray, intercept: float
) -> Column:
    """Return the dot product of each row's features and the weights, plus the intercept."""
    weights = space.uncompressed_weights(weights)

    def score_batch(matrix: CooMatrix) -> pa.Array:
        products = matrix.values * weights[matrix.columns]
        return pa.array(np.bincount(matrix.rows, products, matrix.height) + intercept)

    return _encode_features(spark, space.uncompressed(), score_batch, "double")


def linear_scores(
    spark: SparkSession,
    space: FeatureSpace,
    weights: np.ndarray,
    intercepts: Sequence[float],
) -> Column:
    """Return an array with one `linear_score` per column of the weight matrix."""
    weights = space.uncompressed_weights(weights)

    def score_batch(matrix: CooMatrix) -> pa.Array:
        return to_dense_list_array(matrix.times(weights) + intercepts)

    return _encode_features(spark, space.uncompressed(), score_batch, "array<double>")

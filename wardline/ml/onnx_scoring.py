"""Scoring a DataFrame with an ONNX model.

The executor-side functions are nested so that they are pickled by value, and executors do not
need this package installed.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions.text import identifier
from wardline.sources.files import PathLike
from wardline.sources.scratch import distribute_file

# Supported ONNX input tensor types and their NumPy dtypes.
_TENSOR_TYPES = {
    "tensor(float)": "float32",
    "tensor(double)": "float64",
    "tensor(int32)": "int32",
    "tensor(int64)": "int64",
}


def score_with_onnx(
    df: DataFrame,
    model_path: PathLike,
    features: Sequence[str],
    output_name: str | None = None,
) -> DataFrame:
    """Add ``scores``, an array with the model's output for each row. Requires ``onnxruntime``.

    The model takes either one matrix, whose columns are the features in the given order, or one
    input per feature, matched by name if the names agree and otherwise by position. Nulls are passed
    as NaN. Batches are padded if the model has a fixed batch size. The model file is snapshotted at
    call time, regardless of its size.

    Args:
        output_name: the model output to return. Defaults to the last, which holds the
            probabilities for classifiers. A map of classes is returned as values sorted by key.
    """
    model_file = distribute_file(df.sparkSession, model_path)

    def build_input_feed(inputs: list, matrix: np.ndarray) -> dict[str, np.ndarray]:
        if len(inputs) not in (1, len(features)):
            raise ValueError(
                f"the model has {len(inputs)} inputs, but features are {features}"
            )
        input_names = [spec.name for spec in inputs]
        ordered_names = features if set(input_names) == set(features) else input_names
        input_feed = dict(zip(ordered_names, np.split(matrix, len(inputs), axis=1)))
        for spec in inputs:
            tensor = input_feed[spec.name].astype(_TENSOR_TYPES[spec.type])
            input_feed[spec.name] = tensor.ravel() if len(spec.shape) == 1 else tensor
        return input_feed

    def run_inference(session, matrix: np.ndarray) -> np.ndarray:
        inputs = session.get_inputs()
        output_names = [output_name or session.get_outputs()[-1].name]
        batch_dim = next(iter(inputs[0].shape), None)
        batch_size = (
            batch_dim if isinstance(batch_dim, int) and batch_dim > 0 else len(matrix)
        )
        padded = np.pad(matrix, ((0, -len(matrix) % batch_size), (0, 0)))
        results = []
        for chunk in np.split(padded, len(padded) // batch_size):
            [result] = session.run(output_names, build_input_feed(inputs, chunk))
            if isinstance(result, list):
                result = [
                    [class_scores[key] for key in sorted(class_scores)]
                    for class_scores in result
                ]
            results.append(np.asarray(result, dtype="float64").reshape(batch_size, -1))
        return np.concatenate(results)[: len(matrix)]

    @F.pandas_udf("array<double>")
    def score_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        local_path = SparkFiles.get(model_file)
        session = onnxruntime.InferenceSession(
            local_path, options, ["CPUExecutionProvider"]
        )
        for batch in batches:
            matrix = batch.to_numpy(dtype="float64")
            yield pd.Series(
                list(run_inference(session, matrix)) if len(matrix) else [],
                dtype=object,
            )

    fields_sql = ", ".join(
        f"double({identifier(name)}) AS f{i}" for i, name in enumerate(features)
    )
    return df.withColumn("scores", score_batches(F.expr(f"struct({fields_sql})")))

"""Score token requests with an exported ONNX model."""

from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when
from pyspark.sql.types import FloatType, StructType

from clickrank.models.tensors import UnknownModelError
from clickrank.operators.requests import STATUS_OK, TOKEN_COLUMNS
from clickrank.plans import batches

try:
    import onnxruntime
except ImportError:
    onnxruntime = None

# Every task needs the whole model file, so it is broadcast. Larger files are rejected.
MAX_FILE_BYTES = 2**30
# Bounds memory use per inference call, regardless of request shape.
_TOKENS_PER_CALL = 2**12
_LOG_FATAL_ONLY = 4


class InvalidModelFileError(ValueError):
    """Raised when a model file is too large, fails to load, or has an unexpected signature."""


class ExportedModel:
    """An ONNX model that takes candidate and history inputs and returns one score per request."""

    def __init__(
        self,
        files_df: DataFrame,
        input_names: Sequence[str] = TOKEN_COLUMNS,
        output_name: str = "score",
    ) -> None:
        """Load the model from ``file_bytes`` in ``files_df``, which must have exactly one row."""
        content_within_limit = when(
            octet_length("file_bytes") <= MAX_FILE_BYTES, col("file_bytes")
        )
        rows = files_df.select(content_within_limit).take(2)
        if len(rows) != 1:
            raise UnknownModelError(f"found {'several' if rows else 'no'} model files")
        if rows[0][0] is None:
            raise InvalidModelFileError(
                f"the model file is larger than {MAX_FILE_BYTES} bytes"
            )
        model_bytes = bytes(rows[0][0])
        _validate_signature(model_bytes, input_names, output_name)
        self.inputs = tuple(input_names)
        self.output = output_name
        self._content = files_df.sparkSession.sparkContext.broadcast(model_bytes)

    @classmethod
    def from_file(
        cls,
        spark: SparkSession,
        path: str,
        input_names: Sequence[str] = TOKEN_COLUMNS,
        output_name: str = "score",
    ) -> "ExportedModel":
        """Load an ONNX model from a path or URI."""
        file_df = spark.read.format("binaryFile").load(str(path))
        return cls(
            file_df.select(col("content").alias("file_bytes")), input_names, output_name
        )

    def score(
        self, requests: DataFrame, *keep_cols: str, strict: bool = True
    ) -> DataFrame:
        """Score a batch or streaming DataFrame, returning ``keep_cols`` and ``score``.

        The score is null unless ``status`` is ok. Padding would change scores, so only requests
        with identical shapes are batched together. An inference error fails the job if ``strict``
        is true; otherwise the scores for that call are null.
        """
        model_bc = self._content
        input_names = self.inputs
        output_name = self.output

        def score_partition(
            batch_iter: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batch_iter, None)) is None:
                return
            session = _create_session(model_bc.value)
            for batch in chain([first_batch], batch_iter):
                is_valid = pc.equal(batch["status"], STATUS_OK).to_numpy(
                    zero_copy_only=False
                )
                scores = np.zeros(len(batch), np.float32)
                for row_idx, *tensors in _batch_by_shape(
                    batch, np.flatnonzero(is_valid)
                ):
                    try:
                        [predictions] = session.run(
                            [output_name], dict(zip(input_names, tensors))
                        )
                        scores[row_idx] = predictions.reshape(len(row_idx))
                    except _get_model_error_types():
                        if strict:
                            raise
                        is_valid[row_idx] = False
                yield batch.select(keep_cols).append_column(
                    "score", pa.array(scores, mask=~is_valid)
                )

        schema = StructType([requests.schema[name] for name in keep_cols]).add(
            "score", FloatType()
        )
        required_cols = dict.fromkeys((*keep_cols, "status", *TOKEN_COLUMNS))
        return requests.select(*required_cols).mapInArrow(score_partition, schema)


def _create_session(model_bytes: bytes) -> "onnxruntime.InferenceSession":
    if onnxruntime is None:
        raise ImportError("scoring an exported model needs the onnxruntime package")
    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    # Errors are already raised as exceptions, so avoid logging every failed call.
    options.log_severity_level = _LOG_FATAL_ONLY
    return onnxruntime.InferenceSession(
        model_bytes, options, providers=["CPUExecutionProvider"]
    )


def _get_model_error_types() -> tuple[type[Exception], ...]:
    """Return the exceptions an invalid model can raise; ONNX Runtime has no common base error."""
    state = onnxruntime.capi.onnxruntime_pybind11_state
    validation_errors = state.InvalidArgument, state.InvalidGraph, state.InvalidProtobuf
    return (
        ValueError,
        state.Fail,
        state.NotImplemented,
        state.RuntimeException,
        *validation_errors,
    )


def _validate_signature(
    model_bytes: bytes, input_names: Sequence[str], output_name: str
) -> None:
    try:
        session = _create_session(model_bytes)
    except _get_model_error_types() as error:
        raise InvalidModelFileError(f"the model file does not load: {error}") from error
    actual_inputs = sorted(node.name for node in session.get_inputs())
    actual_outputs = [node.name for node in session.get_outputs()]
    if len(input_names) != len(TOKEN_COLUMNS) or sorted(input_names) != actual_inputs:
        raise InvalidModelFileError(
            f"need the two token inputs {input_names}; the file has {actual_inputs}"
        )
    if output_name not in actual_outputs:
        raise InvalidModelFileError(
            f"need the output {output_name!r}; the file has {actual_outputs}"
        )


def _batch_by_shape(
    batch: pa.RecordBatch, row_idx: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Batch the requests at ``row_idx`` by shape, yielding row indices and both token tensors."""
    candidate_tokens, candidate_len = batches.unnest(
        batch["candidate_tokens"].take(row_idx)
    )
    titles, history_len = batches.unnest(batch["history_tokens"].take(row_idx))
    history_tokens, title_len = batches.unnest(titles)
    history_token_counts = history_len * title_len[np.cumsum(history_len) - history_len]
    token_columns = [
        (tokens.to_numpy(), np.cumsum(sizes) - sizes, sizes)
        for tokens, sizes in (
            (candidate_tokens, candidate_len),
            (history_tokens, history_token_counts),
        )
    ]
    request_shapes = np.column_stack([candidate_len, history_len, history_token_counts])
    unique_shapes, inverse_idx = batches.deduplicate_rows(request_shapes)
    for shape_idx, (candidate_size, slots, history_size) in enumerate(unique_shapes):
        group_idx = np.flatnonzero(inverse_idx == shape_idx)
        for chunk in batches.iter_slices(
            len(group_idx), max(1, _TOKENS_PER_CALL // (candidate_size + history_size))
        ):
            request_idx = group_idx[chunk]
            candidate, history = (
                tokens[offsets[request_idx, None] + np.arange(sizes[request_idx[0]])]
                for tokens, offsets, sizes in token_columns
            )
            yield row_idx[request_idx], candidate, history.reshape(
                len(request_idx), slots, -1
            )

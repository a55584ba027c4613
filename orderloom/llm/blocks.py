"""Apply vectorised functions to size-bounded blocks within each partition, without a shuffle."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderloom.llm.ragged import lengths_to_offsets, run_starts

BLOCK_BYTES = 2 << 20
BATCH_BYTES = 8 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size limit to ``BATCH_BYTES`` unless the session already configures one.

    A task holds three copies of each batch, and Spark's default assumes small rows rather than whole documents.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def iter_blocks(values: pa.Array, target_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices of strings or lists with a total length of about ``target_size``. Values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    starts = run_starts(
        lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1] // target_size
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def annotate(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    inputs: Sequence[Column] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df``, replacing any with the same names.

    ``compute`` receives a block of each of ``inputs`` (default: the sanitised text) and returns one array per column.
    Only the inputs are serialised to Python, and the first one determines the block boundaries.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    @F.arrow_udf(output_schema)
    def compute_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in iter_blocks(batch.field(0), block_bytes):
                yield pa.StructArray.from_arrays(
                    compute(*batch[block].flatten()), output_schema.names
                ).cast(arrow_type)

    # Wrap the UDF in a generator so that a downstream filter on one field cannot make Spark evaluate it twice.
    output_columns = F.inline(
        F.array(compute_blocks(F.struct(*(inputs or [sanitize_text()]))))
    )
    return df.drop(*output_schema.names).select("*", output_columns)

"""Decode the ``file_bytes`` of ZIP archives and other binary files on the executors."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from quarterbook.frames import spread
from quarterbook.sources import decoders


def unpack(archives_df: DataFrame) -> DataFrame:
    """Extract the members of each archive's ``file_bytes``, passing the other columns through.

    Adds ``member_no``, ``member_path``, ``archive_problem``, and the member's uncompressed ``n_bytes`` and ``sha256``.
    ``member_bytes`` is split into one row per zero-based ``chunk_no``, so members can be of any size. An empty
    or corrupt archive produces a single row with a null ``member_no``, so that it can be reported.
    Nested archives are not extracted. Members are never written out as files, which rules out path traversal.
    """
    return expand_files(
        archives_df,
        decoders.member_chunks,
        decoders.MEMBER_COLUMNS | decoders.CHUNK_COLUMNS,
    )


def expand_files(
    files_df: DataFrame,
    decoder: Callable[..., Iterable[dict]],
    decoded_columns: Mapping[str, pa.DataType],
    inputs: Sequence[str] = ("file_bytes",),
) -> DataFrame:
    """Flat-map ``decoder`` over each file's ``inputs`` columns, replacing ``file_bytes`` with ``decoded_columns``."""
    decoded_schema = pa.schema(decoded_columns)
    output_schema = StructType(
        [*files_df.drop("file_bytes").schema, *from_arrow_schema(decoded_schema)]
    )
    decode_batches = partial(
        decoders.expand_batches, expand=decoder, inputs=inputs, added=decoded_schema
    )
    return spread(files_df).mapInArrow(decode_batches, output_schema)

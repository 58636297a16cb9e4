"""Corpus table schemas and DataFrame helpers shared by the operators."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode_outer, struct, xxhash64

from quarterbook.frames import estimate_size_bytes, spread
from quarterbook.scratch import materialize, materialized_briefly

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
}

_SAVE_CONF = {
    # Otherwise a table's upstream shuffle files would fill the executors' disks until the next garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Limit the batch size: a batch of long texts is held both off-heap in the JVM and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
}
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``. A single small file is repartitioned so that several tasks process it."""
    df = spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")
    return (
        spread(df)
        if estimate_size_bytes(df) < _ROW_GROUP_BYTES and len(df.inputFiles()) == 1
        else df
    )


def save(
    rows: DataFrame, label: str, settings: Mapping[str, str] | None = None
) -> DataFrame:
    """Materialize ``rows`` in the shared directory, using resource-saving settings unless the session overrides them."""
    with _temporary_save_conf(rows.sparkSession, settings):
        return materialize(rows, label)


@contextmanager
def saved_briefly(
    rows: DataFrame, label: str, settings: Mapping[str, str] | None = None
) -> Iterator[DataFrame]:
    """Like :func:`save`, but delete the table on exit. Use for large tables that are only read inside the block."""
    with ExitStack() as stack:
        with _temporary_save_conf(rows.sparkSession, settings):
            materialized = stack.enter_context(materialized_briefly(rows, label))
        yield materialized


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` labels by a hash of ``doc_id`` and join them to their documents.

    The limit keeps the labels small enough to broadcast, so no text is shuffled.
    """
    sampled_labels = labels.orderBy(xxhash64("doc_id"), *labels.columns).limit(
        max_examples
    )
    return docs.join(broadcast(sampled_labels), "doc_id")


def join_doc_attributes(docs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Nest each document in a ``doc`` struct and left join ``attributes`` on ``doc_id``.

    Nesting prevents name collisions between document and attribute columns. The join is null-safe.
    """
    nested_docs = docs.select(struct("*").alias("doc"))
    keyed_attributes = attributes.withColumnRenamed("doc_id", "fact_id")
    return nested_docs.join(
        keyed_attributes, col("doc.doc_id").eqNullSafe(col("fact_id")), "left"
    ).drop("fact_id")


def expand_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace a column for each field of ``struct_col``, which is evaluated once however often they are used."""
    with_result = docs.select(
        struct("*").alias("doc"), explode_outer(array(struct_col)).alias("result")
    )
    merged = col("doc")
    for name in with_result.schema["result"].dataType.names:
        merged = merged.withField(name, col("result")[name])
    return with_result.select(merged.alias("doc")).select("doc.*")


@contextmanager
def _temporary_save_conf(
    spark: SparkSession, more: Mapping[str, str] | None
) -> Iterator[None]:
    defaults = {**_SAVE_CONF, **(more or {})}
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

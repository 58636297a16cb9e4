"""Build training sequences from raw documents: filter, deduplicate, resample and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUT_DIR

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns.
Nulls, duplicate rows and empty tables are handled as documented by each stage's operator.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from quarterbook.llm import fuzzy_lines, mixing, near_duplicates, queries, toxicity
from quarterbook.llm.tables import read_table, save
from quarterbook.session import build_session


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic, based on the labelled examples in ``sf_dir``."""
    return toxicity.drop_toxic(
        docs, queries.score_toxicity(spark, docs, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and update ``n_chars``. Documents that become blank as a result are dropped."""
    deduped_df = fuzzy_lines.dedup_lines(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated_row = (
        col("row")
        .withField("text", col("text"))
        .withField("n_chars", length("text").cast("bigint"))
    )
    filtered_df = deduped_df.filter(
        (col("n_lines_removed") == 0) | col("text").rlike(r"\S")
    )
    return filtered_df.select(updated_row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of 5-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample languages that exceed their target weight. Never upsamples, as that would reintroduce duplicates."""
    plan = mixing.plan_mix(
        docs,
        queries.sample_language_examples(spark, sf_dir),
        queries.LANGUAGE_WEIGHTS,
        max_rate=1.0,
    )
    return mixing.resample(docs, plan)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return queries.build_packing_layout(docs)


PIPELINE_STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``PIPELINE_STAGES`` on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="a new folder for the result")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)

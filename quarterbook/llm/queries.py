"""Queries that run each corpus operator on its full input table in a data directory, using production settings."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    get,
    length,
    sha2,
    size,
    struct,
    transform,
)

from quarterbook.errors import ConstraintError
from quarterbook.filesystem import Folder
from quarterbook.frames import find_any_row
from quarterbook.llm import (
    embedding_dedup,
    fuzzy_lines,
    mixing,
    near_duplicates,
    packing,
    pseudonyms,
    secret_scan,
    tokens,
    top_k,
    toxicity,
    warc,
)
from quarterbook.llm.minhash import MinHashConfig
from quarterbook.llm.tables import sample_labelled_docs, read_table, save
from quarterbook.llm.vectors import is_finite
from quarterbook.scratch import new_scratch_path

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.17, "es": 0.13}
MAX_EXAMPLES = 50_000
TOXICITY_THRESHOLD = 0.3
SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
PSEUDONYM_SECRET_CONF = "spark.quarterbook.pseudonyms.secret"
# Insecure: anyone can reverse pseudonyms made with this key. It only exists so the query runs without configuration.
PUBLIC_DEMO_KEY = "public trial key"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 85% Jaccard similarity of their 3-word shingles, and flag the one to keep in each group."""
    scheme = MinHashConfig(shingle_words=3, min_percent=85)
    return near_duplicates.find_groups(read_table(spark, data_dir, "documents"), scheme)


def archive_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC files, read them back, and summarize each page's record and resolved payload."""
    folder = Folder(spark, out_dir or new_scratch_path(spark, "archives"))
    warc.write_archives(read_table(spark, data_dir, "pages"), folder.path)
    if not out_dir:
        folder.remove_at_exit()
    summary = struct(
        length("payload").cast("bigint").alias("bytes"),
        sha2("payload", 256).alias("digest"),
    )
    entries = save(
        warc.scan_archives(spark, folder.path).withColumn("payload", summary),
        "archive-entries",
    )
    if corrupt_entry := find_any_row(warc.build_quarantine_log(entries)):
        raise ConstraintError(
            f"an archive that was just written is damaged: {corrupt_entry.asDict()}"
        )
    return warc.resolve_revisits(warc.records(entries), "payload").selectExpr(
        "page_id",
        "payload.bytes AS payload_bytes",
        "payload.digest AS payload_digest",
        "record_type",
        "refers_to",
    )


ARCHIVE_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), firsts AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
       if(record_type = 'revisit', first_id, NULL) AS refers_to
FROM firsts
"""


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document, using the key from the Spark conf named by ``PSEUDONYM_SECRET_CONF``."""
    key = spark.conf.get(PSEUDONYM_SECRET_CONF, PUBLIC_DEMO_KEY)
    return pseudonyms.pseudonymize(
        read_table(spark, data_dir, "documents"), key
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(pseudonyms)) AS n_replaced",
        "array_join(pseudonyms.kind, ',') AS kinds",
    )


def dedup_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return fuzzy_lines.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, and the sampling rate and copies needed to match ``LANGUAGE_WEIGHTS``."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, sample_language_examples(spark, data_dir), LANGUAGE_WEIGHTS
    )
    posteriors = [
        col("posterior")[i].alias(f"p_{language}")
        for i, language in enumerate(LANGUAGE_WEIGHTS)
    ]
    return plan.select("doc_id", "n_tokens", "domain", *posteriors, "rate", "copies")


def sample_language_examples(
    spark: SparkSession, data_dir: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Sample up to ``max_examples`` labelled documents, returning their ``text`` and their language as ``domain``."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang AS domain"
    )
    return sample_labelled_docs(
        docs, read_table(spark, data_dir, "labels").select("doc_id"), max_examples
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and duplicate group at cosine similarity >= 0.95, and whether it is kept."""
    return embedding_dedup.find_duplicate_groups(
        read_table(spark, data_dir, "embeddings")
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document piece after packing into sequences of ``SEQUENCE_LENGTH`` tokens."""
    return build_packing_layout(read_table(spark, data_dir, "documents"))


def build_packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, replacing each piece's token ids with a checksum."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokens.tokenize(docs, str(tokenizer_path), SEQUENCE_LENGTH, by_word=True)
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th vector, with components quantized to 1/64."""
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite(col("embedding"))
    )
    vectors = finite_embeddings.selectExpr(
        "vec_id", "transform(embedding, x -> floor(64 * double(x))) AS embedding"
    )
    return top_k.search(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, most indicative terms and nearest labelled example."""
    scores = score_toxicity(spark, read_table(spark, data_dir, "documents"), data_dir)
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        array_join("terms", " ").alias("terms"),
        get("neighbours", 0)["doc_id"].alias("nearest_example"),
        get("neighbours", 0)["cosine"].alias("nearest_cosine"),
    )


def score_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Score ``docs`` using the labelled documents in ``data_dir``. A quarter of the labels is held out for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.score(docs, read_table(spark, data_dir, "documents"), train_labels)


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of the rule matches, and all rule- and model-detected spans."""
    docs = read_table(spark, data_dir, "documents")
    scanned = secret_scan.detect_secrets(
        docs, secret_scan.train_markov_models(secret_scan.build_training_samples(docs))
    )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_matches = F.filter(
        "secrets", lambda span: span.kind != secret_scan.RANDOM_KIND
    )
    return scanned.select(
        "doc_id",
        *(count_secrets(rule.kind) for rule in secret_scan.SECRET_RULES),
        sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 4 == 2

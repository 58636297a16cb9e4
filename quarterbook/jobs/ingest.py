"""Ingest landed files and archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from quarterbook.frames import run_concurrently
from quarterbook.jobs.skipped import report_skipped
from quarterbook.operators import extraction
from quarterbook.operators.keys import filter_by_keys
from quarterbook.operators.ledger import CLAIM_KEYWORDS
from quarterbook.scratch import materialize
from quarterbook.sources.archives import unpack
from quarterbook.sources.store import WHOLE_FILE_OPTIONS, Store, Table

ARCHIVE_MEMBERS = Table(
    "members",
    {
        "archive_id": "bigint",
        "source": "string",
        "archive_problem": "string",
        "member_no": "int",
        "member_path": "string",
        "n_bytes": "bigint",
        "sha256": "string",
        "chunk_no": "int",
        "member_bytes": "binary",
    },
    write_options=WHOLE_FILE_OPTIONS,
)
LEDGER = Table(
    "ledger",
    {
        "archive_id": "bigint",
        "member_no": "int",
        "reg_ans": "string",
        "trimestre": "string",
        "ano": "int",
        "valor": "string",
        "descricao": "string",
    },
)
INGESTED_ARCHIVES = Table(
    "ingested_archives",
    {
        "archive_id": "bigint",
        "status": "string",
        "run_no": "int",
        "n_members": "bigint",
        "n_lines": "bigint",
    },
)


def report_bad_files(
    scanned: DataFrame, store: Store, source: str = "file_path"
) -> DataFrame:
    """Materialize a file scan, publish the list of files with a ``problem``, and return the data rows."""
    staged = materialize(scanned, "scanned-files")
    with store.publish() as draft:
        report_skipped(draft, staged.withColumnRenamed(source, "source"))
    return staged.filter("row_no IS NOT NULL").drop("problem")


def unpack_archives(archives: DataFrame, store: Store) -> DataFrame:
    """Store all archive members, report archives that yield none, and return the first chunk of each member."""
    with store.publish() as draft:
        draft.replace(ARCHIVE_MEMBERS, unpack(extraction.label_archives(archives)))
        members = draft.read(ARCHIVE_MEMBERS)
        report_skipped(
            draft, members.withColumn("problem", extraction.archive_problem())
        )
    return members.filter("chunk_no = 0")


def ingest_archives(
    archives: DataFrame,
    store: Store,
    keywords: Sequence[str] = CLAIM_KEYWORDS,
    run_no: int | None = None,
) -> None:
    """Append the claim lines of archives that have not been ingested yet to the ledger.

    The lines and the ingestion log are published atomically, so an interrupted or repeated run neither loses
    nor duplicates data. Logged archives are not reopened. The log records ``run_no``, which defaults to the
    release number. No release is published if there are no new archives.
    """
    with store.publish() as draft:
        pending_ids = archives.select("archive_id").join(
            draft.read(INGESTED_ARCHIVES), "archive_id", "left_anti"
        )
        new_ids = materialize(pending_ids, "unseen-archives")
        n_new, min_id, max_id = new_ids.selectExpr(
            "count(*)", "min(archive_id)", "max(archive_id)"
        ).first()
        draft.report(new_archives=n_new)
        if not n_new:
            return

        if n_new < archives.count():
            # The range predicate lets the scan skip data that contains only older archives.
            archives = filter_by_keys(
                archives.filter(col("archive_id").between(min_id, max_id)),
                new_ids,
                ["archive_id"],
            )
        lines = materialize(
            extraction.extract_archive_claims(archives, keywords), "archive-lines"
        )
        ingestion_log = lines.groupBy("archive_id").agg(
            expr("IF(count(archive_problem) = 0, 'done', 'unreadable') AS status"),
            lit(run_no or draft.number).alias("run_no"),
            expr("count_if(is_first AND member_no IS NOT NULL) AS n_members"),
            count_if("is_claim").alias("n_lines"),
        )
        run_concurrently(
            store.spark,
            lambda: draft.append(LEDGER, lines.filter("is_claim")),
            lambda: draft.append(INGESTED_ARCHIVES, ingestion_log),
            lambda: report_skipped(draft, lines, incremental=True),
        )

"""Track files and archives that produced no rows. A single bad file never fails a job."""

import logging
from functools import partial

from pyspark.sql import DataFrame

from quarterbook.frames import run_concurrently
from quarterbook.sources.store import Draft, Table

log = logging.getLogger(__name__)

SKIPPED_SOURCES = Table("skipped", {"source": "string", "problem": "string"})
# Incremental jobs process each source only once, so they append to a separate table instead of overwriting.
CUMULATIVE_SKIPPED_SOURCES = Table("skipped_so_far", SKIPPED_SOURCES.columns)


def report_skipped(draft: Draft, sources: DataFrame, incremental: bool = False) -> None:
    """Store each ``source`` that has a ``problem``, and report the counts from :func:`count_skipped`."""
    skipped = (
        sources.filter("problem IS NOT NULL")
        .select(*SKIPPED_SOURCES.columns)
        .hint("rebalance")
    )
    write = (
        partial(draft.append, CUMULATIVE_SKIPPED_SOURCES)
        if incremental
        else partial(draft.replace, SKIPPED_SOURCES)
    )
    _, counts = run_concurrently(
        draft.root.spark, lambda: write(skipped), lambda: count_skipped(sources)
    )
    draft.report(
        skipped=sum(counts.values()),
        **{f"skipped_{problem}": count for problem, count in counts.items()},
    )


def count_skipped(sources: DataFrame) -> dict[str, int]:
    """Log and return the number of sources per ``problem``, a low-cardinality column that is safe to collect."""
    counts = dict(
        sorted(
            sources.filter("problem IS NOT NULL").groupBy("problem").count().collect()
        )
    )
    for problem, count in counts.items():
        log.warning("skipped %d source(s): %s", count, problem)
    return counts

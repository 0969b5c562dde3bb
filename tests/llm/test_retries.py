"""Operators that assign row numbers, sample or write files are deterministic under task retries."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from ledgerloom.llm import queries
from ledgerloom.llm.exact_dedup import exact_groups
from ledgerloom.llm.mixing import plan_mix
from ledgerloom.llm.packing import pack_pieces
from ledgerloom.llm.warc.read import read_records, resolve_revisits
from ledgerloom.llm.warc.write import write_archives
from ledgerloom.plans.lineage import scratch_folder
from tests.llm.support import random_text, table


def fail_first_attempt(df):
    """Wrap a DataFrame so that each task's first attempt reverses the rows in every batch and then fails."""

    def inject_failure(batches):
        if TaskContext.get().attemptNumber() == 0:
            yield from (batch[::-1] for batch in batches)
            raise OSError("made-up loss of an executor")
        yield from batches

    return df.mapInArrow(inject_failure, df.schema)


def archived(docs):
    archive_dir = scratch_folder(docs.sparkSession, "archives")
    write_archives(docs.toDF("page_id", "html", "url"), archive_dir)
    return resolve_revisits(read_records(docs.sparkSession, archive_dir), "payload")


def mixed(docs):
    return plan_mix(docs, queries.MIX_CONFIG).draws


def packed(docs):
    return pack_pieces(docs, queries.training_vocabulary(), 64)


@pytest.mark.parametrize("job", [archived, exact_groups, mixed, packed])
def test_task_retries_do_not_change_results(spark, job):
    rows = [
        (doc_id, random_text(doc_id % 25, 5 + doc_id % 25), "ab"[doc_id % 2])
        for doc_id in range(40)
    ]
    docs = table(spark, "doc_id BIGINT, text STRING, source STRING", rows)

    baseline = sorted(job(docs).collect())

    assert len(baseline) >= len(rows)
    assert sorted(job(fail_first_attempt(docs)).collect()) == baseline

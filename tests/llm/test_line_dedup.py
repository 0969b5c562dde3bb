"""Line deduplication matches a reference count over all documents, regardless of how the corpus is batched."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.llm import queries
from ledgerloom.llm.cli import main
from ledgerloom.llm.line_dedup import LineIndex, LineDedupRule, remove_repeated_lines
from ledgerloom.sources.bucketed import BucketedTable
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_conflicting_columns,
    documents,
    run_expected_sql,
    table,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.folders import corrupt_files

FOOTER = "All made-up rights are reserved"


def reference_line_dedup(texts, rule):
    def normalize(line):
        return line.encode().strip().lower().decode()

    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    doc_ids_by_line = {}
    for doc_id, lines in lines_by_doc.items():
        for line in lines:
            doc_ids_by_line.setdefault(normalize(line), set()).add(doc_id)
    owner_by_line = {
        k: max(ids)
        for k, ids in doc_ids_by_line.items()
        if len(k) >= rule.min_length and len(ids) >= rule.min_documents
    }
    kept_lines = {
        doc_id: [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        for doc_id, lines in lines_by_doc.items()
    }
    return {
        i: ("\n".join(kept_lines[i]), len(lines), len(lines) - len(kept_lines[i]))
        for i, lines in lines_by_doc.items()
    }


def collect_results(cleaned_df):
    return {
        doc_id: (row["text"], row["n_lines"], row["n_dropped"])
        for doc_id, row in collect_by_id(cleaned_df).items()
    }


def corpus():
    rng = random.Random(3)
    line_pool = [
        FOOTER,
        f" \t{FOOTER.upper()}\r\x0b",
        f"\xa0{FOOTER}",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "😀" * 19,
        "",
        "menu",
    ]
    line_pool += [f"made-up line number {number} of many" for number in range(150)]
    texts = [
        "\n".join(rng.choices(line_pool, [9] * 9 + [1] * 150, k=rng.randrange(12)))
        for _ in range(90)
    ]
    texts += [f"{FOOTER}\n" * 50_000, *EDGE_CASE_TEXTS * 3, f"{FOOTER}\n{FOOTER}"]
    return {7 * i - 200: text for i, text in enumerate(texts)}


@pytest.mark.parametrize(
    "rule, batches",
    [(LineDedupRule(), 4), (LineDedupRule(), 1), (LineDedupRule(0, 2), 2)],
)
def test_edge_case_texts_match_reference(spark, large_cluster, rule, batches):
    texts = corpus()
    docs = with_conflicting_columns(
        documents(spark, texts.items()),
        "line",
        "lines",
        "hash",
        "dropped",
        "content",
        "n_lines",
    )

    cleaned_df = remove_repeated_lines(docs, rule, batches)

    assert collect_results(cleaned_df) == reference_line_dedup(texts, rule)
    assert cleaned_df.columns == [*docs.columns, "n_dropped"]
    assert cleaned_df.select("lines", "dropped", "row").distinct().collect() == [
        ("mine",) * 3
    ]


def test_deduplicates_by_doc_id_and_drops_null_ids(spark):
    rows = [
        (1, FOOTER, "web"),
        (1, FOOTER, "books"),
        (1, "A lesser text", "x"),
        (2, FOOTER, None),
        (None, FOOTER, "x"),
    ]

    for input_rows in (rows, rows[::-1]):
        cleaned_df = remove_repeated_lines(
            table(spark, "doc_id INT, text STRING, source STRING", input_rows),
            batches=1,
        )
        assert sorted(cleaned_df.collect()) == [
            (1, FOOTER, "web", 1, 0),
            (2, FOOTER, None, 1, 0),
        ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_index_compacts_by_level_and_stores_each_hash_once(
    spark, large_cluster, tmp_path
):
    batches = [
        documents(spark, [(day, f"{FOOTER}\nthe made-up news of day {day}")])
        for day in range(5)
    ]
    runs_per_level, dropped_counts = [], []
    for day, docs in enumerate(batches):
        index = LineIndex(spark, str(tmp_path), fan_in=2)
        index.add(docs, f"day {day}")
        runs_per_level.append([len(runs) for runs in index.levels()])
        dropped_counts.append(index.clean(docs).first().n_dropped)
    index.add(batches[0], "day 0")

    assert runs_per_level == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    assert dropped_counts == [0, 0, 1, 1, 1]
    assert sorted(index.dropped_lines().collect()) == [(1, 0), (2, 0), (3, 0), (4, 0)]
    owner_ids = [
        row.doc_id for runs in index.levels() for run in runs for row in run.collect()
    ]
    assert sorted(owner_ids) == [0, 0, 1, 2, 3, 4]
    buckets = [path.rpartition("_")[2] for path in index.levels()[2][0].inputFiles()]
    assert len(buckets) == len(set(buckets))
    with pytest.raises(ValueError, match="20 code points"):
        LineIndex(spark, str(tmp_path), LineDedupRule(min_length=5))


def test_failed_batch_leaves_index_unchanged(
    spark, large_cluster, tmp_path, monkeypatch
):
    index = LineIndex(spark, str(tmp_path), LineDedupRule(min_documents=2))
    original_write = BucketedTable.write
    docs = documents(spark, [(1, FOOTER), (2, FOOTER)])

    def write_and_fail(*args):
        original_write(*args)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BucketedTable, "write", write_and_fail)
        index.add(docs, "first")
    index.add(docs, "first")

    assert index.dropped_lines().collect() == [(1, 0)]


def test_clean_does_not_read_repeats_from_other_batches(spark, large_cluster, tmp_path):
    index = LineIndex(spark, str(tmp_path), LineDedupRule(min_documents=4), fan_in=2)
    rare_line = "a made-up line that three documents hold"
    index.add(
        documents(
            spark,
            [
                (1, f"{FOOTER}\n{rare_line}\n{rare_line}"),
                (2, f"{FOOTER}\n{rare_line}"),
                (3, FOOTER),
            ],
        ),
        "old",
    )
    corrupt_files(tmp_path.glob("repeats/*/part-*"))
    new_docs = documents(spark, [(4, f"{rare_line}\n{FOOTER}")])

    index.add(new_docs, "new")

    assert collect_results(index.clean(new_docs, "new")) == {4: (rare_line, 2, 1)}


def test_stream_restart_does_not_double_count_indexed_batch(
    spark, large_cluster, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    output_dir = str(tmp_path / "cleaned")
    landing_dir.mkdir()
    cli_args = [
        "follow-lines",
        str(landing_dir),
        output_dir,
        "--index",
        str(tmp_path / "index"),
    ]
    rare_line = "a made-up line that two documents hold"
    text_with_footer = f"{rare_line}\n{FOOTER}"

    def raise_outage(*_):
        raise OSError("made-up outage")

    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": [text_with_footer, None]}),
        landing_dir / "first.parquet",
    )
    main(cli_args)
    pq.write_table(
        pa.table({"doc_id": [3, 4], "text": [text_with_footer, FOOTER]}),
        landing_dir / "second.parquet",
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(LineIndex, "clean", raise_outage)
        main(cli_args)
    main(cli_args)

    assert spark.read.parquet(output_dir).count() == 4
    assert collect_results(spark.read.parquet(output_dir)) == {
        1: (text_with_footer, 2, 0),
        2: ("", 1, 0),
        3: (rare_line, 2, 1),
        4: ("", 1, 1),
    }


def test_query_matches_expected_sql(spark, sample_dir):
    expected = run_expected_sql(queries.repeated_lines, sample_dir)

    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(collect_rows(queries.repeated_lines(spark, sample_dir)), expected)

"""End-to-end tests for the corpus CLI commands, reading and writing tables on disk."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerloom.llm.cli import main
from ledgerloom.llm.packing import ID_TYPE
from tests.llm.support import reference_token_ids

SAMPLE_TEXT = "The miller took his grain to the river and waited there for a boat that was late again"


@pytest.fixture
def given(tmp_path):
    """Return a function that writes columns to a named Parquet table."""
    return lambda name, **columns: pq.write_table(pa.table(columns), tmp_path / name)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command on a named table and returns the output path, named after the command."""

    def run_command(command, source, *options):
        main(
            [
                command,
                str(tmp_path / source),
                str(tmp_path / command),
                *map(str, options),
            ]
        )
        return tmp_path / command

    return run_command


def values(path, *columns):
    return sorted(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))


def test_allowed_pages_round_trip_through_archives(given, run, tmp_path):
    urls = ["http://a.example/1", "http://a.example/ads/2", "http://b.example/3"]
    given("pages", page_id=[1, 2, 3], url=urls, html=["<p>same", "<p>buy", "<p>same"])
    (tmp_path / "rules").write_text("# Advertising\n\nblock a.example/ads/\n")

    run("filter-urls", "pages", "--rules", tmp_path / "rules")
    run("archive", "filter-urls")

    captures = values(run("extract", "archive"), "page_id", "record_type", "payload")
    assert captures == [(1, "revisit", b"<p>same"), (3, "response", b"<p>same")]


def test_chained_commands_produce_packed_sequences(given, run):
    texts = [
        SAMPLE_TEXT.lower(),
        SAMPLE_TEXT,
        f"{SAMPLE_TEXT} today",
        "junk",
        " ".join(reversed(SAMPLE_TEXT.split())),
    ]
    given("docs", doc_id=[1, 2, 3, 4, 5], text=texts, source=["tales"] * 4 + ["noise"])
    tokenizer_args = (
        "--vocabulary",
        Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        "--end-id",
        2,
        "--by-word",
    )

    assert values(run("filter-quality", "docs"), "doc_id") == [(1,), (2,), (3,), (5,)]
    assert values(run("drop-copies", "filter-quality", "--ignore-case"), "doc_id") == [
        (2,),
        (3,),
        (5,),
    ]
    assert values(run("drop-near-copies", "drop-copies"), "doc_id") == [(2,), (5,)]
    assert values(
        run("mix", "drop-near-copies", "--weight", "noise=0", "--max-epochs", 2),
        "doc_id",
    ) == [(2,), (2,)]

    token_ids = reference_token_ids(SAMPLE_TEXT)
    assert values(
        run("count-tokens", "mix", *tokenizer_args), "n_tokens", "documents"
    ) == [(len(token_ids), 2)]
    ((packed,),) = values(run("pack", "mix", *tokenizer_args, "--capacity", 64), "ids")
    assert np.frombuffer(packed, ID_TYPE).tolist() == token_ids * 2 + [0] * (
        64 - 2 * len(token_ids)
    )


def test_saved_model_scores_unseen_documents(given, run, tmp_path):
    given("docs", doc_id=range(20), text=["zz ## qq", SAMPLE_TEXT] * 10)
    given("labels", doc_id=range(20), quality=[0, 1] * 10)
    given("later", doc_id=[0, 1], text=["qq zz", "a boat took the grain"])

    model_path = run("train", "docs", "--labels", tmp_path / "labels")

    scores = values(
        run("score", "later", "--model", model_path), "doc_id", "probabilities"
    )
    assert [np.argmax(probabilities) for _, probabilities in scores] == [0, 1]


def test_existing_output_is_not_overwritten(given, run):
    given("docs", doc_id=[1], text=["Under the MIT License."])
    assert values(run("scan-licenses", "docs"), "labels") == [(["mit"],)]

    with pytest.raises(SystemExit, match="exists already"):
        run("scan-licenses", "docs")


def test_deduplicates_lines_across_sources_and_mines_phrases_and_triplets(
    given, run, tmp_path
):
    given("first", doc_id=[1], text=[f"one\n{SAMPLE_TEXT}"], lang=["en"])
    given("second", doc_id=[2], text=[f"{SAMPLE_TEXT}\ntwo"], lang=["en"])
    given("vectors", vec_id=[1, 2, 3], embedding=[[1.0], [1.0], [0.5]], label=[0, 0, 1])
    index_args = ["--index", str(tmp_path / "index"), "--min-documents", "2"]
    main(
        ["drop-lines", str(tmp_path / "first"), str(tmp_path / "cleaned"), *index_args]
    )

    assert values(run("drop-lines", "second", *index_args), "text") == [("two",)]
    assert values(
        run("mine-phrases", "first", "--min-count", 1, "--top", 1), "phrase"
    ) == [("a boat that",)]
    assert values(
        run("mine-negatives", "vectors", "--anchors", "vec_id = 1"),
        "positive_id",
        "negative_id",
    ) == [(2, 3)]
